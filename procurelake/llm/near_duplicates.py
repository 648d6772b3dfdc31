"""Group near-duplicate documents with ProbMinHash, banding and verification.

A document is a weighted set of five-word shingles.  Every shingle sends
arrivals of a Poisson process, faster for heavier shingles, each to a random
place of the signature; the first arrival keeps the place.  A shingle stops as
soon as its next arrival would come after the last one kept.  Two signatures
agree at a place with their documents' probability Jaccard similarity.

Bands of the signatures propose partners, and the exact share of common
shingles decides.  In a band's bucket every document first meets one member
chosen at random, so a group of thousands of copies costs thousands of pairs,
not millions.  Only documents that then still belong
to different classes, but share a bucket, meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.documents import read_documents
from procurelake.operators.graph import connected_components
from procurelake.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
BANDS, BAND_PLACES = 24, 5
MOST_WEIGHT = 1.25               # of a shingle that is repeated without end
_GOLD, _MIX1, _MIX2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def weighted_shingles(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, shingle, weight) of every different shingle.

    ``words`` holds the word hashes of all documents in a row.  A document of
    fewer than five words is one shingle; one without words has none.

    The weight grows from 1 towards ``MOST_WEIGHT`` with the number of
    occurrences.  Two sets with a share s of common shingles therefore have a
    probability Jaccard similarity of at least s / ``MOST_WEIGHT``, however
    often one of the texts repeats a line.
    """
    doc = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))     # words up to the end
    hashed = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE_WORDS):
        part = np.zeros(len(words), np.uint64)
        part[:len(words) - i] = words[i:] if i else words
        hashed = _mix(hashed + np.where(left > i, part, np.uint64(i)) + _GOLD)
    first = np.zeros(len(words), bool)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    first[starts] = True
    use = (left >= SHINGLE_WORDS) | first
    doc, hashed = doc[use], hashed[use]
    _, at, n = np.unique(_mix(hashed + doc.astype(np.uint64) * _GOLD), return_index=True, return_counts=True)
    return doc[at], hashed[at], MOST_WEIGHT - (MOST_WEIGHT - 1.0) / n


def signatures(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int,
               places: int = BANDS * BAND_PLACES) -> np.ndarray:
    """ProbMinHash signatures (documents x places) of 32-bit shingle marks."""
    # Arrival time in the high half, shingle in the low half: the smallest
    # number is the first arrival.  Positive floats sort like their bits.
    kept = np.full(n_docs * places, np.uint64(0xFFFFFFFFFFFFFFFF))
    time, state = np.zeros(len(doc)), shingle.copy()
    while len(doc):
        state = _mix(state + _GOLD)
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53) / weight
        place = (_mix(state ^ _GOLD) % np.uint64(places)).astype(np.int64)
        arrival = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (
            shingle & np.uint64(0xFFFFFFFF))
        np.minimum.at(kept, doc * places + place, arrival)
        last = (kept.reshape(n_docs, places).max(axis=1) >> np.uint64(32)).astype(np.uint32)
        going = time.astype(np.float32).view(np.uint32) < last[doc]
        doc, shingle, weight, time, state = (x[going] for x in (doc, shingle, weight, time, state))
    return (kept & np.uint64(0xFFFFFFFF)).reshape(n_docs, places)


def band_keys(marks: np.ndarray) -> np.ndarray:
    """One 64-bit key per band: the hash of its number and places."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(marks), 1))
    for i in range(BAND_PLACES):
        keys = _mix(keys * _GOLD + marks[:, i::BAND_PLACES])
    return keys.view(np.int64)


def _words(text: Column) -> Column:
    return F.transform(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def _bands(rows: DataFrame) -> DataFrame:
    """(node, bands, marks) of every text (node, words)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            words = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            ends = column.offsets.to_numpy().astype(np.int64)
            ends = ends - ends[0]
            first = 0
            while first < batch.num_rows:
                # About a million words at a time bound the memory.
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + 1_000_000, "right")) - 1)
                sizes = np.diff(ends[first:last + 1])
                doc, shingle, weight = weighted_shingles(words[ends[first]:ends[last]], sizes)
                marks = signatures(doc, shingle, weight, len(sizes))
                keys = band_keys(marks)
                full = sizes > 0
                rows = np.concatenate([[0], np.cumsum(full)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)),
                     pa.ListArray.from_arrays(pa.array(rows * BANDS), pa.array(keys[full].ravel())),
                     pa.ListArray.from_arrays(pa.array(rows * marks.shape[1]), pa.array(
                         marks[full].astype(np.uint32).view(np.int32).ravel()))],
                    ["node", "bands", "marks"])
                first = last

    return rows.mapInArrow(sign, "node long, bands array<long>, marks array<int>")


def _shingle_set(words: Column) -> Column:
    """Hashes of the different shingles."""
    count = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), count), lambda i: F.hash(
        F.slice(words, i, F.lit(SHINGLE_WORDS)))))


def _similar(a: Column, b: Column, similarity: float) -> Column:
    """Whether two sets share enough elements, by size first."""
    common = F.size(F.array_intersect(a, b))
    return ((F.least(F.size(a), F.size(b)) >= similarity * F.greatest(F.size(a), F.size(b)))
            & (common >= similarity * (F.size(a) + F.size(b) - common)))


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (src, dst) of nodes whose shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("node").alias("src"), F.col("set").alias("a")), "src")
            .join(sets.select(F.col("node").alias("dst"), F.col("set").alias("b")), "dst"))
    return both.where(_similar(F.col("a"), F.col("b"), similarity)).select("src", "dst")


def _pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    return rows.select(F.least(one, other).alias("src"), F.greatest(one, other).alias("dst")).distinct()


def _with_classes(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """Bucket members with their class, only of buckets that hold several classes."""
    classes = connected_components(links)
    placed = buckets.join(classes, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("class"))
    mixed = (placed.groupBy("band").agg(F.min("class").alias("a"), F.max("class").alias("b"))
             .where("a != b").select("band"))
    return placed.join(mixed, "band").checkpoint()


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, text_col: str = "text") -> DataFrame:
    """Map the texts that have a near but different partner to a class.

    Returns (node, class) where ``node`` is ``text_digest`` of the text, so
    equal texts are one node.  Lower case and white space are ignored.  Texts
    without words have no near partners.

    In each bucket all members meet one of them, chosen at random per band.
    Then all pairs of different classes that still share a bucket are
    compared, first by signature, so no likely link is lost.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = (docs.where(F.col(text_col).isNotNull())
             .select(text_digest(F.col(text_col)).alias("node"), _words(F.col(text_col)).alias("words")))
    # Equal texts have equal bands, so one row per text remains.
    signed = _bands(texts).groupBy("node").agg(
        F.first("bands").alias("bands"), F.first("marks").alias("marks")).checkpoint()
    every = signed.select("node", F.explode("bands").alias("band"))
    shared = every.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    buckets = every.join(shared, "band").checkpoint()
    sets = (texts.join(buckets.select("node").distinct(), "node", "left_semi")
            .select("node", _shingle_set(F.col("words")).alias("set"))
            .groupBy("node").agg(F.first("set").alias("set")).checkpoint())

    hubs = (buckets.groupBy("band").agg(F.min(F.struct(F.xxhash64("node", "band"), "node")).alias("hub"))
            .select("band", F.col("hub.node").alias("hub")))
    tried = _pairs(buckets.join(hubs, "band").where("node != hub"), "node", "hub").checkpoint()
    links = _verified(tried, sets, similarity).checkpoint()
    # Far fewer equal places than the lowest weighted similarity of such a pair
    # predicts (4.5 deviations) rule it out before it is formed.
    places, expected = BANDS * BAND_PLACES, similarity / MOST_WEIGHT
    least = places * expected - 4.5 * (places * expected * (1 - expected)) ** 0.5
    mixed = (_with_classes(buckets, links).join(signed.select("node", "marks"), "node").join(sets, "node"))
    others = mixed.select(*[F.col(c).alias(f"other_{c}") for c in mixed.columns])
    equal = F.size(F.filter(F.zip_with("marks", "other_marks", lambda a, b: a == b), lambda same: same))
    # The whole comparison is part of the join, which therefore returns links only.
    found = mixed.join(others, (F.col("band") == F.col("other_band")) & (F.col("class") < F.col("other_class"))
                       & (equal >= least) & _similar(F.col("set"), F.col("other_set"), similarity))
    links = links.unionByName(_pairs(found, "node", "other_node")).checkpoint()
    return connected_components(links).select("node", F.col("component").alias("class"))


def text_digest(text: Column) -> Column:
    """A 64-bit digest; among a billion texts a chance match is unlikely."""
    return F.xxhash64(text)


def label_near_duplicates(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, class_id and the size of the class.

    ``class_id`` is the smallest id of the class.  NULL texts are alone;
    equal texts, empty ones included, share a class.
    """
    classes = near_duplicate_classes(docs, similarity, text_col=text_col)
    alone = F.xxhash64(F.monotonically_increasing_id(), F.lit("no text"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.when(F.col(text_col).isNull(), alone).otherwise(
        text_digest(F.col(text_col))).alias("node")).checkpoint()
    named = (rows.groupBy("node").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
             .join(classes, "node", "left").select("node", "least", "n", F.coalesce("class", "node").alias("class")))
    ids = named.groupBy("class").agg(F.min("least").alias("class_id"), F.sum("n").alias("class_size"))
    return (rows.join(named.select("node", "class").join(ids, "class"), "node")
            .select("doc_id", "class_id", "class_size"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return label_near_duplicates(read_documents(spark, base_dir))
