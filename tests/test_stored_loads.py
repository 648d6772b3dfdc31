"""Loads that store their tables, and rows that must not get lost on the way."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from procurelake import queries as q
from procurelake.operators.lookups import left_join_nulls_apart
from procurelake.operators.merge import replace_groups
from procurelake.plans import analytics, dimensions, incremental, transforms
from procurelake.plans.facts import LAYOUTS
from procurelake.plans.warehouse import Warehouse
from procurelake.sources.folders import FolderTable
from procurelake.sources.readers import Sources
from procurelake.sources.sinks import TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


def test_a_load_is_stored_with_its_run_and_recorded(spark, store):
    first = store.load(spark.createDataFrame([(1, "a")], "k int, v string"), "letters", mark=dt.date(2026, 6, 30))
    store.load(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), "letters",
               mark=dt.datetime(2026, 7, 1, 8, 30))
    assert [tuple(r) for r in first.collect()] == [(1, "a")]      # a later load leaves it alone
    rows, mark = store.newest("letters")
    assert rows.columns == ["k", "v"] and rows.count() == 2 and mark == dt.datetime(2026, 7, 1, 8, 30)
    assert sorted((r.action, r.row_count) for r in store.loads().collect()) == [("loaded", 1), ("loaded", 2)]


def test_an_empty_load_is_a_version_too(spark, store):
    empty = spark.createDataFrame([], "k int")
    assert store.load(empty, "nothing").count() == 0
    rows, mark = store.newest("nothing")
    assert rows.count() == 0 and mark is None
    with pytest.raises(LookupError):
        store.newest("never loaded")


def test_dimension_loads_report_versions_per_extract(spark):
    dim = spark.createDataFrame(
        [("a", dt.date(2026, 1, 1), dt.date(2026, 1, 31), False),
         ("a", dt.date(2026, 2, 1), dt.date(9999, 12, 31), True),
         ("b", dt.date(2026, 1, 1), dt.date(9999, 12, 31), True)],
        "bk string, effective_start date, effective_end date, is_current boolean")
    got = {(str(r.part), r.action): r.row_count for r in dimensions.version_counts(dim).collect()}
    assert got == {("2026-01-01", "inserted"): 2, ("2026-02-01", "inserted"): 1, ("2026-02-01", "expired"): 1}


def test_stored_merge_equals_the_plain_one(spark, store, small_dir):
    stored = Warehouse(Sources(spark, small_dir), store=store)
    plain = Warehouse(Sources(spark, small_dir), load_ts=stored.load_ts)
    a, b = incremental.fact_ap_invoice_merge(stored), incremental.fact_ap_invoice_merge(plain)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    done = {r.action: r.row_count for r in
            store.loads().where("table_name = 'fact_ap_invoice_merge'").collect()}
    assert FolderTable(store, "fact_ap_invoice_merge", LAYOUTS["fact_ap_invoice"]).mark() > incremental.MARK
    assert done["loaded"] + done["inserted"] == a.count()


def test_touched_groups_without_new_rows_lose_their_old_ones(spark):
    prior = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "line int, g int")
    new = spark.createDataFrame([(1, 10), (4, 10)], "line int, g int")
    touched = spark.createDataFrame([(10,), (20,)], "g int")
    assert sorted(map(tuple, replace_groups(prior, new, touched).collect())) == [(1, 10), (3, 30), (4, 10)]


def test_union_by_pattern_sees_every_table_of_the_folder(spark, tmp_path):
    # Two made-up tables, neither of them declared.
    spark.range(2).write.parquet(str(tmp_path / "receipt_notes.parquet"))
    spark.range(3).write.parquet(str(tmp_path / "other.parquet"))
    spark.range(4).withColumn("x", F.lit(1)).write.parquet(str(tmp_path / "old_receipts.parquet"))
    out = transforms.union_by_pattern(Sources(spark, str(tmp_path)))
    assert {r.source_relation: r["count"] for r in out.groupBy("source_relation").count().collect()} == {
        "receipt_notes": 2, "old_receipts": 4}


def test_invoice_lines_without_a_po_line_are_match_exceptions(spark, small_dir):
    s = Sources(spark, small_dir)
    lost = s.raw("invoice_lines").where("po_line_id IS NOT NULL").agg(F.min("po_line_id")).first()[0]
    s._raw["purchase_order_lines"] = s.raw("purchase_order_lines").where(F.col("po_line_id") != lost)
    found = analytics.three_way_match_exceptions(s).where(F.col("po_line_id") == lost).collect()
    assert found and {r.exception for r in found} == {"no_po_line"}


def test_job_state_lies_outside_the_folder_of_one_session(spark, small_dir):
    session_folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    root = q.table_store(spark, small_dir).root
    assert not root.startswith(session_folder)
    assert root.startswith(os.path.dirname(session_folder))
    assert not q._work_dir(spark, small_dir, "streams").startswith(session_folder)


def test_nightly_loads_carry_on_from_their_marks_and_end_as_full_reloads(spark, store, small_dir):
    wh = Warehouse(Sources(spark, small_dir), store=store)
    log = {(r.fact_name, r.load_no): r for r in incremental.nightly_fact_loads(wh, "nights").collect()}
    assert len(log) == 12
    for fact, layout in LAYOUTS.items():
        stored = FolderTable(store, f"nights/{fact}", layout).rows()
        full = getattr(wh, fact)
        columns = [c for c in full.columns if c != "dw_load_datetime"]
        assert sorted(map(tuple, stored.select(columns).collect()), key=repr) == sorted(
            map(tuple, full.select(columns).collect()), key=repr), fact
        first, second, last = (log[fact, n] for n in (1, 2, 3))
        assert last.fact_rows == full.count() == first.inserted + second.inserted + last.inserted
        # Later loads take only what changed.
        assert 0 < last.documents < first.documents / 3 and second.documents < last.documents
    invoices = {r.invoice_id: r for r in wh.sources.clean("invoices").collect()}.values()
    changed = [max(r.created_at, r.updated_at) for r in invoices]
    assert log["fact_ap_invoice", 3].mark == max(changed)
    day = dt.datetime(2026, 7, 1)
    seen = [c if c < day else r.created_at for r, c in zip(invoices, changed) if r.created_at < day]
    assert (log["fact_ap_invoice", 1].documents, log["fact_ap_invoice", 1].mark) == (len(seen), max(seen))
    again = incremental.load_changes(wh, FolderTable(store, "nights/fact_ap_invoice", LAYOUTS["fact_ap_invoice"]),
                                     "fact_ap_invoice")
    assert (again.documents, again.inserted, again.replaced, again.mark) == (0, 0, 0, max(changed))


def test_receipt_lines_are_shuffled_once_for_repeats_and_headers(spark, small_dir):
    rows = Warehouse(Sources(spark, small_dir)).fact_inventory_receipt
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(gr_id" in plan and "hashpartitioning(gr_line_id" not in plan


def test_reports_store_facts_as_they_come_and_read_them_again(spark, store, small_dir):
    first = Warehouse(Sources(spark, small_dir), store=store).prepare_facts()
    # Folders by month would take one more shuffle of every fact.
    assert not any(store.exists(os.path.join(store.root, fact)) for fact in LAYOUTS)
    loaded = {r.table_name: r.row_count for r in store.loads().collect()}
    assert loaded == {fact: getattr(first, fact).count() for fact in LAYOUTS}
    again = Warehouse(Sources(spark, small_dir), store=store).prepare_facts(build=False)
    for fact in LAYOUTS:
        assert sorted(getattr(again, fact).inputFiles()) == sorted(getattr(first, fact).inputFiles())


def test_rows_without_a_key_keep_their_place_in_a_left_join(spark):
    left = spark.range(40).select("id", F.when(F.col("id") % 4 == 0, F.col("id") % 8).alias("k"))
    right = spark.createDataFrame([(0, "a"), (0, "b"), (None, "c")], "k long, name string")
    joined = left_join_nulls_apart(left, right, "k")
    rows = lambda df: sorted(map(tuple, df.select("id", "k", "name").collect()), key=repr)
    assert rows(joined) == rows(left.join(right, "k", "left")) and joined.count() == 45
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") < plan.rindex("isnull(")
