"""Split documents into shards of near-equal size without parting equal texts.

Karmarkar-Karp differencing: a partial partition is a list of subset sums,
one per shard.  The two partial partitions with the largest spread are
combined again and again, one's largest subset with the other's smallest, so
their differences cancel.  The first partial partitions are groups of equal
texts: every large one by itself, and the small ones in parcels far smaller
than a shard.  The size of a parcel follows the table, so their number, and
with it the work that is not spread over tasks, has a fixed bound.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.documents import read_documents
from procurelake.operators.keys import assign_dense_keys
from procurelake.session import ensure_checkpoint_dir

# Bytes a document takes besides its text.
ROW_BYTES = 16


def difference(partials: np.ndarray) -> np.ndarray:
    """Combine partial partitions (rows of subset sums) into one.

    Returns, for every subset of every row, the final subset it joins.
    """
    n, shards = partials.shape
    order = np.argsort(partials, axis=1, kind="stable")
    sums = list(np.take_along_axis(partials, order, 1))
    # places[i][j]: (for a leaf) its column now at place j; (for a merged
    # partition) the places of its two parts that meet at place j.
    parts: list[tuple[int, int, np.ndarray] | None] = [None] * n
    heap = [(-(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        joined = sums[a] + sums[b][::-1]
        new = np.argsort(joined, kind="stable")
        parts.append((a, b, new.astype(np.int32)))
        sums[a] = sums[b] = None
        sums.append(joined[new])
        heapq.heappush(heap, (-(joined[new[-1]] - joined[new[0]]), len(sums) - 1))
    out = np.zeros((n, shards), np.int32)
    final: dict[int, np.ndarray] = {len(parts) - 1: np.arange(shards, dtype=np.int32)}
    for i in range(len(parts) - 1, -1, -1):
        here = final.pop(i)
        if parts[i] is None:
            out[i, order[i]] = here
        else:
            a, b, new = parts[i]
            back = np.empty(shards, np.int32)
            back[new] = here
            final[a], final[b] = back, back[::-1]
    return out


def shard_documents(docs: DataFrame, shards: int = 40, parcels: int = 10_000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row to a shard so that the shards' bytes are near equal.

    Equal texts share a shard (NULL texts count as one text of no bytes), also
    when their copies together exceed an even share; the other shards are then
    even among themselves.  Small groups are dealt in about ``parcels`` parcels.
    Returns doc_id, size (text bytes plus 16), text_crc32, shard and slot
    (0, 1, ... within the shard).  Repeated rows keep a slot each.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    digest = F.sha2(text, 256)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), digest.alias("digest"),
        F.pmod(F.xxhash64(digest), F.lit(parcels)).cast("int").alias("parcel")).checkpoint()

    groups = rows.groupBy("digest", "parcel").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * parcels > total              # fewer than ``parcels`` groups can be
    items = (groups.groupBy(F.when(large, F.col("digest")).alias("digest"), F.when(~large, F.col("parcel")).alias("parcel"))
             .agg(F.sum("size").alias("size")).toPandas()
             .sort_values(["size", "digest", "parcel"], ascending=False, ignore_index=True))
    partials = np.zeros((len(items), shards), np.int64)
    partials[:, 0] = items["size"]
    items["shard"] = difference(partials)[:, 0] if len(items) else 0
    alone = items["digest"].notna()
    whole = spark.createDataFrame(items.loc[alone, ["digest", "shard"]], "digest string, own int")
    dealt = spark.createDataFrame(items.loc[~alone, ["parcel", "shard"]].astype(int), "parcel int, shared int")
    out = (rows.join(F.broadcast(whole), "digest", "left").join(F.broadcast(dealt), "parcel", "left")
           .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard")))

    ranked = assign_dense_keys(out, "slot", ["shard", "doc_id", "text_crc32"], start=0)
    starts = ranked.groupBy("shard").agg(F.min("slot").alias("_start"))
    return (ranked.join(F.broadcast(starts), "shard")
            .withColumn("slot", F.col("slot") - F.col("_start"))
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return (shard_documents(read_documents(spark, base_dir), 40)
            .withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
