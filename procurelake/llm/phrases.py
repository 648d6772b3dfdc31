"""Mine collocations: phrases whose words occur together more than their parts suggest.

Prefix-free parsing: pieces of text between punctuation marks are cut where a
word's own hash says so, so equal passages give equal chunks wherever they
stand.  The distinct chunks form a dictionary with the number of times each
occurs, and phrases are counted once per distinct chunk, weighted by that
number.  A chunk also holds the first words of the next one, as context for
phrases that reach across the cut; a phrase counts where its first word
belongs to the chunk itself.

Phrases are counted in two passes over the dictionary.  The first sums hashes
of words and word pairs and notes the frequent ones in a bit table of fixed
size; the second counts the phrases themselves, leaving out those that hold a
rare pair.  The table may let rare phrases through, which costs time, but
hides no frequent one, and final counts are over the words themselves.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.llm.documents import read_documents
from procurelake.session import ensure_checkpoint_dir

LONGEST = 4                      # words of a phrase, at most
LEAST_CHUNK, ONE_CUT_IN = 8, 8   # words before a chunk may end, and of how many words one ends it
HELD_CHUNKS = 400_000            # distinct chunks that a task sums up before it sends them on
FILTER_BITS = 27                 # log2 of the bits that note frequent words and pairs
ROWS_AT_ONCE = 200_000           # chunks whose words a task holds at once
_FOLD = bytes.maketrans(b".,;:!?\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 9 + b" abcdefghijklmnopqrstuvwxyz")


def chunks_of(piece: bytes) -> Iterator[tuple[bytes, int]]:
    """Cut a piece's words into chunks, each with the number of words at its end that are context."""
    words = piece.split()
    start, at = 0, LEAST_CHUNK
    while at < len(words):
        if zlib.crc32(words[at]) % ONE_CUT_IN:
            at += 1
            continue
        end = min(at + LONGEST - 1, len(words))
        yield b" ".join(words[start:end]), end - at
        start, at = at, at + LEAST_CHUNK
    yield b" ".join(words[start:]), 0


def chunk_dictionary(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Distinct chunks per language with the times each occurs: lang, chunk, context, n.

    NULL texts hold nothing; documents without a language count as ``und``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Chunks without context, and the others, by language.
        whole: dict[str, Counter] = defaultdict(Counter)
        cuts: dict[str, Counter] = defaultdict(Counter)

        def emptied() -> Iterator[pa.RecordBatch]:
            for lang in whole.keys() | cuts.keys():
                chunks = [*whole[lang], *(c for c, _ in cuts[lang])]
                context = [0] * len(whole[lang]) + [k for _, k in cuts[lang]]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(chunks)), pa.array(chunks, pa.binary()).cast(pa.string()),
                     pa.array(context, pa.int32()), pa.array([*whole[lang].values(), *cuts[lang].values()], pa.int64())],
                    ["lang", "chunk", "context", "n"])
            whole.clear()
            cuts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                pieces = text.as_buffer().to_pybytes().translate(_FOLD).split(b"\n")
                whole[lang].update([b" ".join(p.split()) for p in pieces if p.count(b" ") < LEAST_CHUNK])
                for piece in pieces:
                    if piece.count(b" ") >= LEAST_CHUNK:
                        cuts[lang].update(chunks_of(piece))
                if len(whole[lang]) + len(cuts[lang]) > HELD_CHUNKS:
                    yield from emptied()
        yield from emptied()

    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                       F.col(text_col).alias("text")).where("text is not null")
    return (rows.mapInArrow(cut, "lang string, chunk string, context int, n long").where("chunk != ''")
            .groupBy("lang", "chunk", "context").agg(F.sum("n").alias("n")))


class ChunkWords:
    """The words of many chunks of a language in a row, as numbers, and where phrases may start."""

    def __init__(self, lang: str, rows: pa.Table):
        words = pc.split_pattern(rows["chunk"].combine_chunks(), " ")
        sizes = pc.list_value_length(words).to_numpy()
        coded = words.flatten().dictionary_encode()
        self.names, self.words = coded.dictionary, coded.indices.to_numpy()
        # Words from here to the end of the chunk.
        self.after = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(self.words))
        self.starts = self.after > np.repeat(rows["context"].to_numpy(), sizes)
        self.times = np.repeat(rows["n"].to_numpy(), sizes)
        self.keys = pd.util.hash_array((lang + "\t" + self.names.to_pandas()).to_numpy(object),
                                       categorize=False)[self.words]

    def pair_keys(self) -> np.ndarray:
        """A hash for each word and the one after it (of no use at the end of a chunk)."""
        ahead = np.roll(self.keys, -1)
        mixed = (self.keys ^ (ahead >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ahead
        return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Table]]:
    """The dictionary's rows by language, in groups of about ``ROWS_AT_ONCE``."""
    held: dict[str, list[pa.RecordBatch]] = defaultdict(list)
    for batch in batches:
        for lang in batch.column(0).unique().to_pylist():
            held[lang].append(batch.filter(pc.equal(batch.column(0), lang)))
            if sum(b.num_rows for b in held[lang]) >= ROWS_AT_ONCE:
                yield lang, pa.Table.from_batches(held.pop(lang))
    for lang, rows in held.items():
        yield lang, pa.Table.from_batches(rows)


def _sum_up(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first place of each distinct key, its summed weights, and every key's number among them."""
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=keys[order[:1]] - keys.dtype.type(1)) != 0
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    firsts = np.flatnonzero(new)
    return order[firsts], np.add.reduceat(weights[order], firsts) if len(keys) else weights, number


def frequent_filter(dictionary: DataFrame, least: int, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit table that has the bit of every word and word pair found ``least`` times or more."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _by_language(batches):
            held = ChunkWords(lang, rows)
            pairs = held.starts & (held.after > 1)
            keys = np.concatenate([held.keys[held.starts], held.pair_keys()[pairs]]).view(np.int64)
            first, n, _ = _sum_up(keys, np.concatenate([held.times[held.starts], held.times[pairs]]))
            yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(n)], ["key", "n"])

    bit = F.col("key").bitwiseAND(F.lit((1 << bits) - 1)) + 1        # Spark counts buckets from 1
    tables = (dictionary.mapInArrow(hashes, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= least).groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bitmap")).collect())
    # At most 2^bits bits in all, however many phrases there are.
    table = np.zeros(1 << bits, bool)
    for r in tables:
        found = np.unpackbits(np.frombuffer(r["bitmap"], np.uint8), bitorder="little")
        start = (r["bucket"] - 1) * len(found)
        table[start:start + len(found)] = found[:len(table) - start]
    return np.packbits(table)


def count_phrases(dictionary: DataFrame, least: int, bits: int = FILTER_BITS) -> DataFrame:
    """Phrases of 1 to ``LONGEST`` words found ``least`` times or more: lang, phrase, words, n."""
    sent = dictionary.sparkSession.sparkContext.broadcast(frequent_filter(dictionary, least, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def noted(keys: np.ndarray) -> np.ndarray:
            at = (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
            return (sent.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)

        for lang, rows in _by_language(batches):
            held = ChunkWords(lang, rows)
            pairs = noted(held.pair_keys())
            here, codes = held.starts & noted(held.keys), held.words.astype(np.int64)
            for size in range(1, LONGEST + 1):
                if size > 1:
                    # Phrases one word shorter have numbers by now; add the next word.
                    here = here & (held.after >= size) & np.roll(pairs, 2 - size)
                    codes = codes * len(held.names) + np.roll(held.words, 1 - size)
                at = np.flatnonzero(here)
                first, n, codes[at] = _sum_up(codes[at], held.times[at])
                words = [held.names.take(pa.array(held.words[at[first] + k])) for k in range(size)]
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), pc.binary_join_element_wise(*words, " "),
                                                  pa.array(n)], ["lang", "phrase", "n"])

    return (dictionary.mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "n"))


def _words(phrase: str, first: int | Column, n: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Score the phrases of two words and more by their weakest cut; drop parts of longer phrases.

    A phrase goes if a longer one that holds it occurs at least 80 % as often.
    Returns lang, phrase, a, l, r and score.
    """
    longer = counts.where("words > 1")
    cuts = longer.select("lang", "phrase", "words", F.col("n").alias("a"),
                         F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("n"))
    cuts = (cuts.withColumns({"left": _words("phrase", 1, F.col("k")),
                              "right": _words("phrase", F.col("k") + 1, F.col("words"))})
            .join(part.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(part.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase")
              .agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*"))
    inner = (longer.where("words > 2").select("lang", F.col("n").alias("outer_n"), "words", "phrase",
                                              F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
             .select("lang", "outer_n", "size", "phrase",
                     F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("first"))
             .groupBy("lang", _words("phrase", F.col("first"), F.col("size")).alias("phrase"))
             .agg(F.max("outer_n").alias("outer_n")))
    part_of_longer = F.expr("cast(outer_n as decimal(20,0)) * 100 >= cast(a as decimal(20,0)) * 80")
    return (scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(part_of_longer, F.lit(False)))
            .select("lang", "phrase", "a", "l", "r", "score"))


def best_phrases(scored: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language by score, then frequency, then phrase, with their rank.

    Tasks first rank shares of a language, so no task sees all its phrases.
    """
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = (scored.withColumn("share", share)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
             .where(F.col("rank") <= most))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= most).drop("share"))


def mine_phrases(docs: DataFrame, least: int = 30, most: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The best collocations of every language.

    A to Z count as lower case; punctuation and line ends part phrases, blanks
    and tabs part words.  Returns lang, rank, phrase, a (times found), l and r
    (times its two parts are found), n (words of the language) and score.
    """
    spark = docs.sparkSession
    # The dictionary is read several times, so it becomes a table.
    folder = f"{ensure_checkpoint_dir(spark)}/phrases-{uuid.uuid4().hex}"
    chunk_dictionary(docs, text_col, lang_col).write.parquet(folder)
    dictionary = spark.read.parquet(folder)
    counts = count_phrases(dictionary, least).checkpoint()
    own = F.size(F.split("chunk", " ")) - F.col("context")
    totals = dictionary.groupBy("lang").agg(F.sum(own * F.col("n")).alias("n"))
    return (best_phrases(score_phrases(counts), most).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 best collocations of every language among all documents."""
    return mine_phrases(read_documents(spark, base_dir))
