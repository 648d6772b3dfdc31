"""Find benchmark items inside training documents.

The benchmark items form a BM25 inverted index.  Passages of every document
are the queries; block-max WAND skips passages and postings that cannot reach
the threshold and returns every item that does.  A hit counts when the passage
also repeats the item's question, as five-word shingles, and its answer.

Every item is searched in passages that suit its own length, so a long item
does not change where a short one is found.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.documents import id_and_text, read_documents
from procurelake.session import ensure_checkpoint_dir

_WORD = re.compile(r"[^\W_]+")
SHINGLE_WORDS = 5
K1, B = 1.2, 0.75
BLOCK = 32                      # postings that share one upper bound
STRETCH = 1 << 18               # words of a text that are looked at together


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def split_item(text: str) -> tuple[list[str], list[str]]:
    """Question and answer: parted after the last question mark, else before the last quarter."""
    at = text.rfind("?") + 1
    question, answer = words_of(text[:at]), words_of(text[at:])
    if not question or not answer:
        words = words_of(text)
        cut = max(1, len(words) * 3 // 4)
        question, answer = words[:cut], words[cut:]
    return question, answer


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}


def passage_step(length: int) -> int:
    """Words between the starts of passages for items of this length.

    Passages are two steps long, so an item lies whole in one of them.
    """
    return max(16, 1 << (length - 1).bit_length())


@dataclass
class WordStatistics:
    """What BM25 takes from the whole benchmark."""

    items: int
    mean_length: float
    spread: dict[str, int]       # items that hold a word

    @classmethod
    def of(cls, words: list[list[str]]) -> WordStatistics:
        return cls(len(words), sum(map(len, words)) / max(len(words), 1),
                   Counter(w for item in words for w in set(item)))


@dataclass
class Postings:
    items: np.ndarray
    impacts: np.ndarray
    bounds: np.ndarray           # highest impact of each block
    bound: float


class ItemIndex:
    """BM25 postings whose impacts are shares of the item's own best score.

    ``statistics`` describe the benchmark that the items are part of; without
    them, the items are all there is.
    """

    def __init__(self, items: list[tuple[int | None, str]], statistics: WordStatistics | None = None):
        self.ids = [i for i, _ in items]
        self.parts = [split_item(t) for _, t in items]
        words = [q + a for q, a in self.parts]
        lengths = [len(w) for w in words]
        statistics = statistics or WordStatistics.of(words)
        mean, n, spread = statistics.mean_length, statistics.items, statistics.spread
        found = defaultdict(list)
        for i, item in enumerate(words):
            weights = {w: math.log(1 + (n - spread[w] + 0.5) / (spread[w] + 0.5)) * c * (K1 + 1)
                       / (c + K1 * (1 - B + B * lengths[i] / mean)) for w, c in Counter(item).items()}
            whole = sum(weights.values())
            for w, x in weights.items():
                found[w].append((i, x / whole))
        self.postings = {}
        for w, rows in found.items():
            impacts = np.array([x for _, x in rows])
            bounds = np.maximum.reduceat(impacts, np.arange(0, len(impacts), BLOCK))
            self.postings[w] = Postings(np.array([i for i, _ in rows]), impacts, bounds, float(impacts.max()))
        # Frequent words are in most passages.  What they can add to any one
        # item is known, so only the rare words need a search.
        self.frequent = {w for w, items in found.items() if len(items) > max(1, len(words) // 50)}
        shares = np.zeros(len(words))
        for w in self.frequent:
            shares[self.postings[w].items] += self.postings[w].impacts
        self.frequent_shares = shares
        self.frequent_share = float(shares.max(initial=0.0))
        self.bounds = {w: p.bound for w, p in self.postings.items() if w not in self.frequent}
        self.steps = np.array([passage_step(n) for n in lengths], np.int64)
        # The rare words' postings in one piece, to look at whole documents.
        rare = [self.postings[w] for w in self.bounds]
        self.rows = {w: i for i, w in enumerate(self.bounds)}
        self.begins = np.concatenate([[0], np.cumsum([len(p.items) for p in rare])]).astype(np.int64)
        self.rare_items = np.concatenate([p.items for p in rare] or [np.zeros(0, np.int64)])
        self.rare_impacts = np.concatenate([p.impacts for p in rare] or [np.zeros(0)])

    def promising(self, words: list[str], threshold: float) -> list[tuple[int, int]]:
        """Passages, as (step, start), in which some item of that step may reach the threshold.

        Repeated words count each time, so the sums are upper bounds.
        """
        rows = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(rows >= 0)
        begins = self.begins[rows[at]]
        sizes = self.begins[rows[at] + 1] - begins
        hits = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        items = self.rare_items[hits]
        # The passage that starts at step k covers steps k and k + 1.
        cells = np.repeat(at, sizes) // self.steps[items]
        keys = np.concatenate([cells + 1, cells]) * len(self.ids) + np.tile(items, 2)
        keys, which = np.unique(keys, return_inverse=True)
        sums = np.bincount(which, np.tile(self.rare_impacts[hits], 2), len(keys))
        items = keys % max(len(self.ids), 1)
        able = sums >= threshold - self.frequent_shares[items] - 1e-9
        starts = np.maximum(keys[able] // max(len(self.ids), 1) - 1, 0)
        steps = self.steps[items[able]]
        found = set(zip(steps.tolist(), (starts * steps).tolist()))
        # Items that frequent words alone may find are searched everywhere.
        for step in set(self.steps[self.frequent_shares >= threshold - 1e-9].tolist()):
            found.update((step, start) for start in range(0, len(words), step))
        return sorted(found)

    def search(self, query: set[str], threshold: float) -> list[tuple[int, float]]:
        """Every item that scores ``threshold`` or more."""
        least = threshold - self.frequent_share
        rare = [w for w in query if w in self.bounds]
        if sum(map(self.bounds.__getitem__, rare)) < least:
            return []
        found = []
        for item, score in self._wand([self.postings[w] for w in rare], least):
            score += self._sum([self.postings[w] for w in self.frequent.intersection(query)], item)
            if score >= threshold:
                found.append((item, score))
        return found

    @staticmethod
    def _sum(lists: list[Postings], item: int) -> float:
        total = 0.0
        for p in lists:
            i = int(np.searchsorted(p.items, item))
            if i < len(p.items) and p.items[i] == item:
                total += p.impacts[i]
        return total

    def _wand(self, lists: list[Postings], threshold: float) -> list[tuple[int, float]]:
        """Items whose impacts in ``lists`` add up to the threshold, by block-max WAND."""
        if threshold <= 0:
            return [(i, self._sum(lists, i)) for i in range(len(self.ids))]
        at, found = [0] * len(lists), []
        live = list(range(len(lists)))
        while live:
            live.sort(key=lambda k: lists[k].items[at[k]])
            total, pivot = 0.0, None
            for n, k in enumerate(live):
                total += lists[k].bound
                if total >= threshold:
                    pivot = n
                    break
            if pivot is None:
                break
            item = lists[live[pivot]].items[at[live[pivot]]]
            while pivot + 1 < len(live) and lists[live[pivot + 1]].items[at[live[pivot + 1]]] == item:
                pivot += 1
            front = live[:pivot + 1]
            blocks = {k: int(np.searchsorted(lists[k].items, item)) // BLOCK for k in front}
            ceiling = sum(lists[k].bounds[b] for k, b in blocks.items() if b < len(lists[k].bounds))
            if ceiling < threshold:
                # No item up to the nearest block end can reach the threshold.
                ends = [lists[k].items[min((b + 1) * BLOCK, len(lists[k].items)) - 1]
                        for k, b in blocks.items() if b < len(lists[k].bounds)]
                target = min([e for e in ends if e >= item] + [lists[k].items[at[k]] - 1 for k in live[pivot + 1:]]) + 1
                target = max(target, item + 1)
            else:
                score = self._sum([lists[k] for k in front], item)
                if score >= threshold:
                    found.append((int(item), score))
                target = item + 1
            for k in front:
                at[k] = int(np.searchsorted(lists[k].items, target))
            live = [k for k in live if at[k] < len(lists[k].items)]
        return found


def contaminations(text: str, index: ItemIndex, threshold: float = 0.6, question_overlap: float = 0.8,
                   answer_overlap: float = 0.5) -> dict[int, tuple[float, float, float]]:
    """Items found in a text: their best score and overlaps."""
    words = words_of(text)
    found: dict[int, tuple[float, float, float]] = {}
    # Steps are powers of two, so every stretch starts where a passage does.
    longest = int(index.steps.max(initial=1))
    stretch = max(STRETCH, longest)
    for low in range(0, len(words), stretch):
        for step, start in index.promising(words[low:low + stretch + longest], threshold):
            passage = words[low + start:low + start + 2 * step]
            present = set(passage)
            pieces = None
            for item, score in index.search(present, threshold - 1e-9):
                if index.steps[item] != step:
                    continue
                pieces = pieces or shingles(passage)
                question, answer = index.parts[item]
                asked = shingles(question)
                asks = len(asked & pieces) / len(asked) if len(question) >= SHINGLE_WORDS else float(
                    f" {' '.join(question)} " in f" {' '.join(passage)} ")
                answers = len(present.intersection(answer)) / len(set(answer)) if answer else 1.0
                if asks >= question_overlap and answers >= answer_overlap:
                    found[item] = max(found.get(item, (0.0,)), (score, asks, answers))
    return found


def benchmark_blocks(items: DataFrame, block_chars: int) -> list[tuple[list[tuple], WordStatistics]]:
    """Items (item_id, text) in blocks of about ``block_chars`` characters.

    Each block comes with the statistics of the whole benchmark for its own
    words, so scores do not depend on the number of blocks.
    """
    blocks = 1 + int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    number = F.pmod(F.xxhash64("text"), F.lit(blocks)).cast("int").alias("block")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [words_of(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, words), pa.int64()), pa.array(
                [sorted(set(w)) for w in words], pa.list_(pa.string()))], ["block", "length", "words"])

    counted = items.select(number, "text").mapInArrow(count, "block int, length long, words array<string>")
    whole = counted.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    words = counted.select("block", F.explode("words").alias("word"))
    spread = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.collect_set("block").alias("blocks")).checkpoint()
    parts = []
    for block in range(blocks):
        rows = items.where(number == block).orderBy("item_id", "text").collect()
        counts = spread.where(F.array_contains("blocks", block)).select("word", "n").collect()
        parts.append(([(r["item_id"], r["text"]) for r in rows],
                      WordStatistics(whole["n"], whole["mean"] or 0.0, {r["word"]: r["n"] for r in counts})))
    return parts


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, block_chars: int = 8_000_000,
                         id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                         item_text_col: str = "text") -> DataFrame:
    """Pairs of document and benchmark item, with score and overlaps.

    Items without words are left out, and so are documents without text.  A
    large benchmark is searched in blocks of about ``block_chars`` characters,
    each of which fits an index that every worker can hold; every block reads
    the documents once.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where(
        F.col("text").rlike(r"[\p{L}\p{N}]"))
    texts = id_and_text(docs, id_col, text_col)
    ids = texts.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType
    schema = f"doc_id {ids[0]}, item_id {ids[1].simpleString()}, score double, question double, answer double"

    def hits(block: tuple[list[tuple], WordStatistics]) -> DataFrame:
        sent = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*sent.value)
            for batch in batches:
                at, item, values = [], [], []
                for row, text in enumerate(batch.column(1)):
                    for i, overlaps in contaminations(text.as_py(), index).items():
                        at.append(row)
                        item.append(index.ids[i])
                        values.append(overlaps)
                scores = np.array(values, float).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())),
                     pa.array(item, pa.string() if ids[1].typeName() == "string" else pa.int64()).cast(
                         pa.string() if ids[1].typeName() == "string" else pa.int64()),
                     *map(pa.array, scores.T.copy())],
                    ["doc_id", "item_id", "score", "question", "answer"])

        return texts.mapInArrow(search, schema)

    return reduce(DataFrame.unionByName, map(hits, benchmark_blocks(items, block_chars)))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    benchmark = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    return find_benchmark_items(read_documents(spark, base_dir), benchmark)
