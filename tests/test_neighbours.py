"""Rows next to each other in the order of a whole table, without a window over all of it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from procurelake.operators import quality
from procurelake.operators.keys import beside


@pytest.mark.parametrize("partitions", [1, 50])
@pytest.mark.parametrize("step", [-1, 1])
def test_neighbours_reach_across_stretches(spark, partitions, step):
    values = [None, *range(0, 60, 2), 61, 64]
    df = spark.createDataFrame([(v,) for v in reversed(values)], "v int").repartition(partitions)
    got = {r.v: r.other for r in beside(df, "other", "v", ["v"], step, stretch=4).collect()}
    around = [None, *values, None]
    assert got == {v: around[i + 1 + step] for i, v in enumerate(values)}


def test_checks_without_groups_find_planted_faults(spark):
    numbers = spark.range(1, 2_000).where("id not in (77, 1500)").repartition(9)
    assert [(r.previous_id, r.id) for r in quality.sequential_values(numbers, "id").orderBy("id").collect()] == [
        (76, 78), (1499, 1501)]
    ranges = spark.range(500).select((F.col("id") * 10).alias("lo"), (F.col("id") * 10 + 10).alias("hi"))
    wrong = ranges.withColumn("hi", F.when(F.col("lo") == 400, 415).when(F.col("lo") == 900, 900).otherwise(F.col("hi")))
    found = quality.mutually_exclusive_ranges(wrong.repartition(9), "lo", "hi").collect()
    assert sorted((r.lo, r.failed_test) for r in found) == [(400, "upper_before_next"), (900, "lower_below_upper")]
