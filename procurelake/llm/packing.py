"""Pack documents into as few fixed-length training sequences as possible.

Best-fit in bulk-synchronous rounds.  Documents are range-sorted by length,
longest first, and the room left in open sequences is kept sorted by size.
A round places all documents of one length at once: a sweep finds the
smallest gaps that hold them (their successors), documents compete for the
gaps by rank, the gaps shrink, and the next length follows.  Only when no
gap is large enough do new sequences open.

Documents of one length are interchangeable, and so are gaps of one size.
The sweep therefore runs over runs of equal gaps, of which there are few
however many documents there are, and the documents take their places by
their rank: a join of every piece with the round that placed its length.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.documents import id_and_text, read_documents
from procurelake.llm.tokens import encoded_parts
from procurelake.operators.keys import assign_dense_keys
from procurelake.session import ensure_checkpoint_dir


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's ids and one ``end_id``, cut into pieces of ``capacity`` ids.

    Returns doc_id, piece, start, length and the CRC-32 of the piece's ids.
    A NULL or empty text is one piece holding only ``end_id``.
    """
    width = 4 * capacity
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, number, length, crc = [], [], [], []

            def add(row: int, k: int, ids: bytes) -> None:
                rows.append(row)
                number.append(k)
                length.append(len(ids) // 4)
                crc.append(zlib.crc32(ids))

            for row, parts in groupby(encoded_parts(batch.column(1), tokenizer_path),
                                      key=itemgetter(0)):
                k, held = 0, b""
                for _, ids in chain(parts, [(row, end)]):
                    held += ids
                    while len(held) > width:
                        add(row, k, held[:width])
                        k, held = k + 1, held[width:]
                add(row, k, held)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(number, pa.int32()),
                 pa.array([x * capacity for x in number], pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def best_fit_rounds(counts: dict[int, int], capacity: int) -> list[tuple]:
    """Place ``counts[length]`` documents of each length, longest first.

    Returns rows (length, first, last, sequence, per, offset): the documents
    of that length ranked ``first`` to ``last`` fill sequences from
    ``sequence`` on, ``per`` in each, the first of them at ``offset``.
    """
    gaps: list[int] = []                       # sizes of open gaps, ascending
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size -> (sequence, how many)
    placed, opened = [], 0

    def leave(size: int, sequence: int, n: int) -> None:
        if size and n:
            if not runs[size]:
                bisect.insort(gaps, size)
            runs[size].append((sequence, n))

    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                size = gaps[at]
                sequence, n = runs[size].pop()
                if not runs[size]:
                    gaps.pop(at)
            else:
                size, sequence, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            per = size // length
            here = min(left, n * per)
            full, rest = divmod(here, per)
            placed.append((length, first, first + here - 1, sequence, per, capacity - size))
            leave(size - per * length, sequence, full)
            leave(size - rest * length, sequence + full, 1 if rest else 0)
            used = full + (rest > 0)
            leave(size, sequence + used, n - used)
            first, left = first + here, left - here
    return placed


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence and its place there.

    ``pieces`` has columns doc_id, piece and length (1 to ``capacity``);
    other columns stay.  Adds sequence_id and offset; the pieces of one
    sequence fill it from 0 on without gaps.  Equal lengths are taken in
    order of id and piece.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    # The sort below reads its input twice, so the pieces are kept first.
    kept = pieces.checkpoint()
    counts = {r["length"]: r["n"] for r in
              kept.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    ranked = assign_dense_keys(kept, "_position",
                               [F.desc("length"), F.col("doc_id"), F.col("piece")], start=0)
    begins, n = {}, 0
    for length in sorted(counts, reverse=True):
        begins[length] = n
        n += counts[length]
    rounds = [(length, begins[length] + first, begins[length] + last, sequence, per, offset)
              for length, first, last, sequence, per, offset in best_fit_rounds(counts, capacity)]
    # The number of rounds is bounded by the capacity, not by the documents.
    plan = spark.createDataFrame(
        rounds, "_length long, _first long, _last long, _sequence long, _per long, _offset long")
    nth = F.col("_position") - F.col("_first")
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                        & F.col("_position").between(F.col("_first"), F.col("_last")))
            .withColumns({
                "sequence_id": F.col("_sequence") + F.floor(nth / F.col("_per")).cast("long"),
                "offset": F.col("_offset") + nth % F.col("_per") * F.col("length")})
            .drop("_position", *plan.columns))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(token_pieces(read_documents(spark, base_dir), path))
