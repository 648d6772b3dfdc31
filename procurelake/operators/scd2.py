"""Type-2 slowly changing dimensions.

A load compares each business key's current version with the key's row in a
new master extract by a fingerprint of the tracked attributes:

1. a current version whose stored fingerprint differs from the extract's is
   closed: ``effective_end = as_of - 1 day``, ``is_current = false``;
2. every key of the extract that then has no current version gets a new one
   starting ``as_of`` and open until 9999-12-31, with the next surrogate keys
   in business-key order.

Keys missing from an extract stay as they are, and a NULL stored fingerprint
never compares unequal, so such a version is never closed.

Two entry points share the rules:

* :func:`apply_scd2` runs one nightly load ``(prior, extract, as_of) -> next``
  with one full outer join on the business key.
* :func:`replay_scd2` rebuilds a dimension from a stacked history of extracts
  in a single pass: partition the extract rows by business key, order by
  extract date, and open a version wherever the fingerprint differs from the
  key's previous appearance.  This equals folding :func:`apply_scd2` over the
  extracts in date order, but costs one shuffle however many extracts there are.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelake.functions.columns import OPEN_END, ntz_lit, row_hash
from procurelake.operators.keys import assign_dense_keys


@dataclass(frozen=True)
class SCD2Spec:
    """How one master table maps onto its type-2 dimension."""

    dimension: str
    source_id: str
    source_code: str
    sk: str
    bk: str
    # Fingerprint inputs over the source row, in hash order.
    hash_parts: Callable[[], list[Column]]
    # Stored attribute columns (name -> expression over the source row), in
    # dimension column order.
    attributes: Callable[[], dict[str, Column]]
    with_update_date: bool = False

    def columns(self) -> list[str]:
        cols = [self.sk, self.bk, *self.attributes().keys(), "effective_start",
                "effective_end", "is_current", "source_row_hash", "dw_insert_date"]
        if self.with_update_date:
            cols.append("dw_update_date")
        return cols


def _as_ts(d: Column) -> Column:
    return F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd"))


def extract_rows(source: DataFrame, spec: SCD2Spec) -> DataFrame:
    """One row per (business key, extract date): the smallest source id wins.

    Partitioning by the business key here is reused by every later window of
    the replay, so the whole rebuild costs this one shuffle.
    """
    by_code = source.repartition(spec.source_code)
    w = Window.partitionBy(spec.source_code, "extract_date").orderBy(spec.source_id)
    first = (by_code.withColumn("_rn", F.row_number().over(w))
             .where(F.col("_rn") == 1).drop("_rn"))
    attrs = spec.attributes()
    return first.select(
        F.col(spec.source_code).alias(spec.bk),
        F.col("extract_date"),
        *[expr.alias(name) for name, expr in attrs.items()],
        row_hash(*spec.hash_parts()).alias("source_row_hash"),
    )


def tracked_changes(rows: DataFrame, spec: SCD2Spec) -> DataFrame:
    """Classify each (key, extract) as 'new', 'changed' or 'same'.

    ``previous_extract_date`` is the latest earlier extract holding the key.
    """
    w = Window.partitionBy(spec.bk).orderBy("extract_date")
    prev_hash = F.lag("source_row_hash").over(w)
    return (rows
            .withColumn("previous_extract_date", F.lag("extract_date").over(w))
            .withColumn("_prev_hash", prev_hash)
            .withColumn("change_kind",
                        F.when(F.col("previous_extract_date").isNull(), F.lit("new"))
                        .when(F.col("_prev_hash") != F.col("source_row_hash"), F.lit("changed"))
                        .otherwise(F.lit("same")))
            .drop("_prev_hash"))


def replay_scd2(source: DataFrame, spec: SCD2Spec, first_sk: int = 1) -> DataFrame:
    """Rebuild the dimension from every extract of ``source``, oldest first.

    Equivalent to loading the extracts one by one, in ``extract_date`` order,
    into an empty dimension with ``as_of = extract_date``.  Load times are
    the extract dates at midnight, so a rebuild is repeatable.
    """
    changes = tracked_changes(extract_rows(source, spec), spec)
    versions = changes.where(F.col("change_kind") != "same")
    w = Window.partitionBy(spec.bk).orderBy("extract_date")
    next_start = F.lead("extract_date").over(w)
    versions = (versions
                .withColumn("_next_start", next_start)
                .withColumn("effective_start", F.col("extract_date"))
                .withColumn("effective_end",
                            F.coalesce(F.date_sub("_next_start", 1), F.lit(OPEN_END)))
                .withColumn("is_current", F.col("_next_start").isNull())
                .withColumn("dw_insert_date", _as_ts(F.col("extract_date"))))
    if spec.with_update_date:
        versions = versions.withColumn(
            "dw_update_date",
            F.coalesce(_as_ts(F.col("_next_start")), F.col("dw_insert_date")))
    keyed = assign_dense_keys(versions, spec.sk, ["effective_start", spec.bk], first_sk)
    return keyed.select(*spec.columns())


def replay_load_counts(source: DataFrame, spec: SCD2Spec) -> DataFrame:
    """Per extract: versions expired, inserted, left unchanged, and absent keys.

    ``absent`` is the number of current versions after the load whose key is
    missing from the extract: every key seen so far has exactly one current
    version, so it is the running count of new keys minus the keys present.
    """
    changes = tracked_changes(extract_rows(source, spec), spec)
    per_extract = changes.groupBy("extract_date").agg(
        F.count_if(F.col("change_kind") == "changed").alias("expired"),
        F.count_if(F.col("change_kind") != "same").alias("inserted"),
        F.count_if(F.col("change_kind") == "same").alias("unchanged"),
        F.count_if(F.col("change_kind") == "new").alias("_new"),
        F.count(F.lit(1)).alias("_present"),
    )
    # One row per extract: the running window is over a tiny table.
    w = Window.orderBy("extract_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_extract.select(
        F.lit(spec.dimension).alias("dimension"),
        "extract_date",
        F.col("expired").cast("long"),
        F.col("inserted").cast("long"),
        F.col("unchanged").cast("long"),
        (F.sum("_new").over(w) - F.col("_present")).cast("long").alias("absent"),
    )


def apply_scd2(prior: DataFrame, extract: DataFrame, spec: SCD2Spec,
               as_of: _dt.date, load_ts: _dt.datetime | None = None) -> DataFrame:
    """One nightly load of ``extract`` into the dimension ``prior``.

    Returns the next dimension state with an extra ``_action`` column:
    'closed' (history passed through), 'kept', 'expired', 'inserted'.
    ``load_ts`` stamps inserted rows (and ``dw_update_date`` of expired ones);
    it defaults to ``as_of`` at midnight.
    """
    load_ts = load_ts or _dt.datetime.combine(as_of, _dt.time())
    ts = ntz_lit(load_ts)
    attrs = list(spec.attributes().keys())
    src = (extract_rows(extract.withColumn("extract_date", F.lit(as_of)), spec)
           .drop("extract_date"))

    closed = prior.where(~F.col("is_current")).withColumn("_action", F.lit("closed"))
    current = prior.where(F.col("is_current"))
    cur_cols = [c for c in prior.columns]
    cur = current.select(*[F.col(c).alias(f"_cur_{c}") for c in cur_cols])
    joined = cur.join(src, cur[f"_cur_{spec.bk}"] == src[spec.bk], "full")

    has_cur = F.col(f"_cur_{spec.sk}").isNotNull()
    has_src = F.col(spec.bk).isNotNull()
    # NULL != x is unknown, so a NULL stored fingerprint never expires.
    differs = F.coalesce(F.col("_cur_source_row_hash") != F.col("source_row_hash"), F.lit(False))
    expire = has_cur & has_src & differs
    insert = has_src & (~has_cur | expire)

    def current_row(extra: dict[str, Column]) -> list[Column]:
        out = []
        for c in spec.columns():
            out.append(extra.get(c, F.col(f"_cur_{c}")).alias(c))
        return out

    kept = joined.where(has_cur & ~expire).select(
        *current_row({}), F.lit("kept").alias("_action"))
    expired_extra = {
        "effective_end": F.date_sub(F.lit(as_of), 1),
        "is_current": F.lit(False),
    }
    if spec.with_update_date:
        expired_extra["dw_update_date"] = ts
    expired = joined.where(expire).select(
        *current_row(expired_extra), F.lit("expired").alias("_action"))

    new_rows = joined.where(insert).select(
        F.col(spec.bk), *[F.col(a) for a in attrs],
        F.lit(as_of).alias("effective_start"),
        F.lit(OPEN_END).alias("effective_end"),
        F.lit(True).alias("is_current"),
        F.col("source_row_hash"),
        ts.alias("dw_insert_date"),
        *([ts.alias("dw_update_date")] if spec.with_update_date else []),
    )
    max_sk = prior.agg(F.max(spec.sk)).first()[0]
    start = max(int(max_sk or 0), 0) + 1
    inserted = (assign_dense_keys(new_rows, spec.sk, [spec.bk], start)
                .select(*spec.columns()).withColumn("_action", F.lit("inserted")))
    return (closed.select(*spec.columns(), "_action")
            .unionByName(kept).unionByName(expired).unionByName(inserted))
