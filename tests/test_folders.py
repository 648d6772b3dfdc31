"""Facts stored by month and key slot: merges touch only the folders they must."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from procurelake.operators.merge import DuplicateKeyError
from procurelake.sources.folders import FolderTable, Layout
from procurelake.sources.sinks import TableStore

SCHEMA = "k int, line int, day int, v string"
MARK = dt.datetime(2026, 7, 1, 12)


@pytest.fixture
def table(spark, tmp_path):
    return FolderTable(TableStore(spark, str(tmp_path / "tables")), "facts", Layout(("k",), "day", slots=16))


@pytest.fixture(scope="module")
def stored(spark):
    return spark.range(1_000).select(F.col("id").cast("int").alias("k"), (F.col("id") % 50).cast("int").alias("line"),
                                     (20260101 + F.col("id") % 6 * 100).cast("int").alias("day"), F.lit("old").alias("v"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_small_merge_leaves_other_folders_alone(spark, table, stored):
    before = _rows(table.replace(stored, dt.datetime(2026, 6, 30)))
    files = set(table.rows().inputFiles())
    # One change, one row that moves to another month, one new row.
    delta = [(3, 3, 20260401, "new"), (6, 6, 20260601, "moved"), (5_000, 0, 20270101, "added")]
    done = table.merge(spark.createDataFrame(delta, SCHEMA), MARK)
    assert (done.inserted, done.replaced, done.rows) == (1, 2, 1_001)
    assert _rows(table.rows()) == sorted([r for r in before if r[0] not in (3, 6)] + delta, key=repr)
    assert table.mark() == MARK
    assert len(files - set(table.rows().inputFiles())) <= 3      # of 96 folders
    counts = {r.action: r.row_count for r in table.store.loads().where("action != 'loaded'").collect()}
    assert counts == {"inserted": 1, "replaced": 2}


def test_the_first_load_computes_its_rows_once(spark, table, stored):
    computed = spark.sparkContext.accumulator(0)

    def mark(v):
        computed.add(1)
        return v

    table.replace(stored.limit(0))
    done = table.merge(stored.withColumn("v", F.udf(mark)("v")), MARK)
    assert (done.inserted, done.replaced, done.rows, computed.value) == (1_000, 0, 1_000, 1_000)
    assert _rows(table.rows()) == _rows(stored)


def test_a_first_load_with_a_repeated_key_is_not_recorded(table, stored):
    table.replace(stored.limit(0))
    with pytest.raises(DuplicateKeyError):
        table.merge(stored.union(stored.where("k = 3")), MARK)
    assert table.rows().count() == 0 and table.mark() is None


def test_one_month_reads_one_month(table, stored):
    table.replace(stored)
    may = table.rows(months=[202605])
    assert {r.day for r in may.collect()} == {20260501}
    assert all("fact_month=202605" in f for f in may.inputFiles())


def test_groups_lose_rows_that_the_delta_lacks(spark, tmp_path, stored):
    table = FolderTable(TableStore(spark, str(tmp_path)), "lines", Layout(("k",), "day", ("line",), slots=8))
    before = _rows(table.replace(stored))
    delta = spark.createDataFrame([(7, 7, 20260201, "new")], SCHEMA)
    done = table.merge(delta, None, groups=spark.createDataFrame([(7,), (8,), (None,)], "line int"))
    assert (done.inserted, done.replaced) == (0, 1)
    assert _rows(table.rows()) == sorted([r for r in before if r[1] not in (7, 8)] + [(7, 7, 20260201, "new")], key=repr)


def test_empty_tables_null_dates_and_repeated_keys(spark, table, stored):
    assert table.state() is None and table.mark() is None
    with pytest.raises(LookupError):
        table.rows()
    assert table.replace(stored.limit(0)).columns == stored.columns
    assert table.merge(stored.limit(0), None).rows == 0
    odd = spark.createDataFrame([(1, 1, None, None), (None, 1, 0, "x")], SCHEMA)
    assert table.merge(odd, MARK).rows == 2 and _rows(table.rows()) == _rows(odd)
    with pytest.raises(DuplicateKeyError):
        table.merge(odd.union(odd), MARK)


def test_only_own_unused_runs_are_deleted(spark, table, stored):
    table.replace(stored)
    other = FolderTable(table.store, "facts", table.layout)
    for n in range(3):
        other.replace(stored.withColumn("v", F.lit(str(n))))
    assert len(other.drop_old_runs(keep=1)) == 2
    assert len([f for f in os.listdir(table.path) if f.startswith("dw_run_id=")]) == 2
    assert table.rows().count() == 1_000
