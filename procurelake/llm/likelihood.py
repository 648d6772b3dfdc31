"""Score texts with a hidden Markov language model.

Latent states emit symbols: a frequent word is a symbol of its own, other
words share one by their ending.  Baum-Welch sums expected counts over all
partitions; the scaled forward recursion gives a text's exact likelihood.  A
word that shares its symbol also pays for its own share of that symbol, taken
from counts over the whole training corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.documents import id_and_text, read_documents
from procurelake.session import ensure_checkpoint_dir

STATES = 8
ENDINGS = 256                 # symbols shared by words that end alike
OWN_SYMBOLS = 8_192           # most words with a symbol of their own
COUNTED_WORDS = 1 << 18       # most words whose counts travel with the model
STRETCH = 512                 # symbols that training takes as one sequence
END = 1                       # stands for the end of a text among the word keys
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_keys(text: Column) -> Column:
    """A 64-bit key per token: 56 bits for the word, 8 for its ending."""
    words = F.filter(F.split(F.translate(text, _UPPER, _LOWER), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.concat(F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(F.lit(-256)).bitwiseOR(
        F.xxhash64(F.right(w, F.lit(2))).bitwiseAND(F.lit(255)))), F.array(F.lit(END).cast("long")))


@dataclass
class Vocabulary:
    """Counts of frequent words and totals of the endings that the others share."""

    keys: np.ndarray           # sorted
    counts: np.ndarray
    symbols: np.ndarray
    ending_cost: np.ndarray    # log10 of the words and tokens behind each ending
    n_symbols: int
    tokens: int
    words: int


def _least_count(counts: DataFrame, most: int) -> int:
    """The count from which on at most ``most`` words remain."""
    steps = (counts.groupBy(F.least("n", F.lit(20_000)).alias("at")).agg(F.count(F.lit(1)).alias("words"))
             .collect())
    total, least = 0, 20_001
    for r in sorted(steps, key=lambda r: -r["at"]):
        total += r["words"]
        if total > most:
            break
        least = r["at"]
    return least


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Read the frequent words of ``counts`` (key, n) and sum up the rest."""
    tokens, words = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    top = counts.where(F.col("n") >= _least_count(counts, COUNTED_WORDS)).toPandas().sort_values("key")
    keys, n = top["key"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    own = np.zeros(len(keys), bool)
    own[np.argsort(-n, kind="stable")[:OWN_SYMBOLS]] = True
    symbols = (keys & 255).astype(np.int16)
    symbols[own] = ENDINGS + np.arange(own.sum())
    shared = np.full(ENDINGS, 1.0)
    for r in (counts.groupBy(F.col("key").bitwiseAND(F.lit(255)).alias("ending"))
              .agg((F.sum("n") + F.count(F.lit(1))).alias("mass")).collect()):
        shared[r["ending"]] += r["mass"]
    np.subtract.at(shared, keys[own] & 255, n[own] + 1)
    return Vocabulary(keys, n, symbols, np.log10(shared), ENDINGS + int(own.sum()), tokens or 0, words)


def encode_texts(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Symbols per text, sums over its frequent words, and the keys of the others.

    ``rows`` has the columns id, learn and keys; id and learn come along.
    """
    sent = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = sent.value
        for batch in batches:
            column = batch.column(2)
            keys, ends = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            ends = ends - ends[0]
            at = np.searchsorted(v.keys, keys)
            at[at == len(v.keys)] = 0
            known = v.keys[at] == keys if len(v.keys) else np.zeros(len(keys), bool)
            symbols = (keys & 255).astype(np.int16)
            logs, cost = np.zeros(len(keys)), np.zeros(len(keys))
            if len(v.keys):
                symbols[known] = v.symbols[at[known]]
                logs[known] = np.log10(v.counts[at[known]] + 1.0)
            shares = symbols < ENDINGS
            cost[shares] = logs[shares] - v.ending_cost[symbols[shares]]
            starts = ends[:-1]
            rest = np.concatenate([[0], np.cumsum(~known)])[ends].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)),
                pa.array(np.add.reduceat(known.astype(np.int64), starts) if len(starts) else []).cast(pa.int64()),
                pa.array(np.add.reduceat(logs, starts) if len(starts) else []).cast(pa.float64()),
                pa.array(np.add.reduceat(cost, starts) if len(starts) else []).cast(pa.float64()),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(symbols)),
                pa.ListArray.from_arrays(pa.array(rest), pa.array(keys[~known]))],
                ["id", "learn", "n_tokens", "frequent", "log_counts", "log_shares", "symbols", "rare"])

    return rows.select("id", "learn", "keys").mapInArrow(
        encode, f"id {rows.schema['id'].dataType.simpleString()}, learn boolean, n_tokens long, frequent long, log_counts double, log_shares double, "
                "symbols array<smallint>, rare array<long>")


def length_groups(column: pa.Array, most: int = 300_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of similar length as (rows, symbols by step, texts still running by step)."""
    values, ends = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    ends = ends - ends[0]
    sizes = np.diff(ends)
    order = np.argsort(-sizes, kind="stable")
    first = 0
    while first < len(order):
        longest = sizes[order[first]]
        rows = order[first:first + max(1, most // longest)]
        first += len(rows)
        steps = np.arange(longest)
        at = ends[rows][:, None] + steps
        table = values[np.minimum(at, len(values) - 1)].T.astype(np.int64)
        yield rows, table, (sizes[rows][:, None] > steps).sum(axis=0)


@dataclass
class MarkovModel:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray           # symbols x states


def log_likelihoods(column: pa.Array, model: MarkovModel) -> np.ndarray:
    """log10 probability of every symbol sequence, by the scaled forward recursion."""
    out = np.zeros(len(column))
    for rows, table, running in length_groups(column):
        now, total = model.start * model.emit[table[0]], np.zeros(len(rows))
        for t in range(len(table)):
            n = running[t]
            if t:
                now = (now[:n] @ model.move) * model.emit[table[t, :n]]
            scale = now.sum(axis=1)
            total[:n] += np.log10(scale)
            now /= scale[:, None]
        out[rows] = total
    return out


def training_stretches(texts: DataFrame) -> DataFrame:
    """The column symbols in stretches, with ``opens`` on the first of each text.

    Long and short texts then take the same time and memory per symbol.  Every
    symbol counts; only the moves from one stretch to the next are not learned.
    """
    cuts = F.sequence(F.lit(0), F.size("symbols") - 1, F.lit(STRETCH))
    return texts.select("symbols", F.explode(cuts).alias("at")).select(
        F.slice("symbols", F.col("at") + 1, F.lit(STRETCH)).alias("symbols"), (F.col("at") == 0).alias("opens"))


def expected_counts(column: pa.Array, opens: np.ndarray, model: MarkovModel) -> tuple[np.ndarray, float]:
    """Expected starts, moves and emissions (rows: 1 + states + symbols), and the log10 probability.

    Stretches that do not open a text begin in the long-run mix of states.
    """
    k, total = len(model.start), 0.0
    usual = np.linalg.matrix_power(model.move, 256)[0]
    starts, moves, emits = np.zeros(k), np.zeros((k, k)), np.zeros_like(model.emit)
    back, ones = np.ascontiguousarray(model.move.T), np.ones(k)
    for rows, table, running in length_groups(column):
        odds = model.emit.take(table, axis=0)              # steps x texts x states
        beliefs, shrink = np.zeros_like(odds), np.ones(table.shape)
        now = np.where(opens[rows][:, None], model.start, usual)
        for t, n in enumerate(running):
            now = (now[:n] @ model.move if t else now) * odds[t, :n]
            np.divide(1.0, now @ ones, out=shrink[t, :n])
            now *= shrink[t, :n, None]
            beliefs[t, :n] = now
        total -= np.log10(shrink).sum()
        odds *= shrink[..., None]
        later = np.ones((running[-1], k))
        for t in range(len(table) - 2, -1, -1):
            n = running[t + 1]
            push = odds[t + 1, :n] * later[:n]
            moves += beliefs[t, :n].T @ push
            # Texts that end here have nothing later.
            later = np.ones((running[t], k)) if running[t] > n else push
            later[:n] = push @ back
            beliefs[t, :n] *= later[:n]
        starts += beliefs[0][opens[rows]].sum(axis=0)
        seen, weight = table.ravel(), beliefs.reshape(-1, k)
        for s in range(k):
            emits[:, s] += np.bincount(seen, weight[:, s], len(emits))
    return np.vstack([starts, moves * model.move, emits]), float(total)


def sum_counts(texts: DataFrame, model: MarkovModel) -> np.ndarray:
    """Expected counts of all stretches: every partition sums its own, Spark adds them up.

    The last row holds the log10 probability.
    """
    k, sent = len(model.start), texts.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 + k + len(sent.value.emit), k))      # the last row holds the probability
        for batch in batches:
            if batch.num_rows:
                counts, found = expected_counts(
                    batch.column(0), batch.column(1).to_numpy(zero_copy_only=False), sent.value)
                total[:-1] += counts
                total[-1, 0] += found
        found = np.flatnonzero(total.any(axis=1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), *map(pa.array, total[found].T.copy())],
            ["item", *[f"s{i}" for i in range(k)]])

    sums = (texts.select("symbols", "opens").mapInArrow(count, "item int, " + ", ".join(f"s{i} double" for i in range(k)))
            .groupBy("item").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(k)]).toPandas())
    total = np.zeros((2 + k + len(model.emit), k))
    if len(sums):
        total[sums["item"]] = sums.drop(columns="item").to_numpy()
    return total


def estimate(counts: np.ndarray) -> MarkovModel:
    """The model that the expected counts suggest."""
    k, share = counts.shape[1], lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    return MarkovModel(share(counts[0] + 0.1, 0), share(counts[1:k + 1] + 0.1, 1), share(counts[k + 1:-1] + 0.02, 0))


def train_markov(texts: DataFrame, n_symbols: int, settled: float = 1e-4, parts: int = 4, seed: int = 11) -> MarkovModel:
    """Baum-Welch over every text, until a pass gains less than the share ``settled`` of the log probability.

    A pass takes the texts' stretches in ``parts``, each stored in even partitions.
    After each part its new counts replace those of the pass before and the
    model is estimated again from the counts of all parts, so it settles in
    fewer passes.  ``texts`` holds stored rows with a column symbols.
    """
    random = np.random.default_rng(seed)
    emit = random.dirichlet(np.full(n_symbols, 1.0), STATES).T + 1.0 / n_symbols
    move = np.full((STATES, STATES), 0.3 / STATES) + 0.7 * np.eye(STATES)
    model = MarkovModel(np.full(STATES, 1 / STATES), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    # About two million symbols a task, and at least one task a core.
    symbols = texts.agg(F.sum(F.size("symbols"))).first()[0] or 0
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, symbols // (parts * 2_000_000))
    part_of = F.pmod(F.xxhash64("symbols"), F.lit(parts))
    stored = [training_stretches(texts).where(part_of == part).repartition(tasks).checkpoint()
              for part in range(parts)]
    before, counts = -np.inf, {}
    while True:
        for part, stretches in enumerate(stored):
            counts[part] = sum_counts(stretches, model)
            model = estimate(sum(counts.values()))
        total = sum(c[-1, 0] for c in counts.values())
        if total - before <= settled * abs(total):
            return model
        before = total


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of every text, next to an add-one word-count baseline.

    ``learn`` marks the rows to learn from; it may use any column of ``docs``.
    One row per input row; NULL and empty texts hold only the end token.
    With nothing to learn from, every word is unknown and shares even odds.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = id_and_text(docs.withColumn(id_col, F.struct(F.col(id_col).alias("id"), learn.alias("learn"))),
                        id_col, text_col)
    rows = texts.select("doc_id.id", "doc_id.learn", word_keys(F.col("text")).alias("keys"))
    counts = (rows.where("learn").select(F.explode("keys").alias("key")).groupBy("key")
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    vocabulary = build_vocabulary(counts)
    # Rows get their numbers once stored, so a second read cannot give others.
    encoded = encode_texts(rows, vocabulary).checkpoint().withColumn("row", F.monotonically_increasing_id())
    model = train_markov(encoded.where("learn").select("symbols"), vocabulary.n_symbols)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:7], pa.array(log_likelihoods(batch.column(7), sent.value))],
                ["row", "doc_id", "learn", "n_tokens", "frequent", "log_counts", "log_shares", "log_symbols"])

    scored = encoded.select("row", "id", "learn", "n_tokens", "frequent", "log_counts", "log_shares", "symbols").mapInArrow(
        score, f"row long, doc_id {rows.schema['id'].dataType.simpleString()}, learn boolean, n_tokens long, frequent long, log_counts double, log_shares double, log_symbols double")
    # Words too rare to travel with the model find their counts by a join.
    rare = (encoded.select("row", F.explode("rare").alias("key")).join(counts, "key")
            .groupBy("row").agg(F.count(F.lit(1)).alias("found"), F.sum(F.log10(F.col("n") + 1.0)).alias("logs")))
    more = F.coalesce("logs", F.lit(0.0))
    mass = F.lit(float(np.log10(vocabulary.tokens + vocabulary.words + 1)))
    return (scored.join(rare, "row", "left").select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens",
        (F.col("frequent") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * mass).alias("base_score"),
        (F.col("log_symbols") + F.col("log_shares") + more).alias("score")))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents; a seventh is held out of training."""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return score_texts(read_documents(spark, base_dir), F.coalesce(learn, F.lit(True)))
