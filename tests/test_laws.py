"""Whole-table laws the jobs must keep on the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from procurelake import queries as q
from procurelake.operators import quality
from procurelake.operators.merge import DuplicateKeyError, merge_upsert
from procurelake.plans import incremental, rejects
from procurelake.plans.warehouse import Warehouse
from procurelake.sources.readers import Sources
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    return base


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("merge,full", [
    (incremental.fact_ap_invoice_merge, "fact_ap_invoice"),
    (incremental.fact_purchase_order_merge, "fact_purchase_order"),
    (incremental.fact_requisition_merge, "fact_requisition"),
    (incremental.fact_inventory_receipt_merge, "fact_inventory_receipt"),
])
def test_incremental_equals_full_reload(spark, folder, merge, full):
    wh = Warehouse(Sources(spark, _dir(folder)))
    merged = merge(wh)
    cols = [c for c in merged.columns if c != "dw_load_datetime"]
    assert _rows(merged, cols) == _rows(getattr(wh, full), cols)


def test_null_mark_loads_everything(spark):
    wh = Warehouse(Sources(spark, _dir("sf0.001")))
    merged = incremental.fact_ap_invoice_merge(wh, mark=None)
    cols = [c for c in merged.columns if c != "dw_load_datetime"]
    assert _rows(merged, cols) == _rows(wh.fact_ap_invoice, cols)


def test_merge_rejects_a_key_twice_in_the_delta(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    delta = spark.createDataFrame([(2, "b"), (2, "c")], "k int, v string")
    with pytest.raises(DuplicateKeyError):
        merge_upsert(target, delta, ["k"])


def test_merge_replaces_inserts_and_never_deletes(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    delta = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    got = sorted(map(tuple, merge_upsert(target, delta, ["k"]).collect()), key=repr)
    assert got == sorted([(1, "a"), (2, "B"), (3, "c"), (None, "n")], key=repr)


def test_merged_invoice_fact_equals_full_reload_check(spark):
    assert q.dq_equality(spark, _dir("sf0.01")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_rows_plus_rejects_are_the_distinct_source_lines(spark, folder):
    s = Sources(spark, _dir(folder))
    wh = Warehouse(s)
    rej = rejects.fact_load_rejects(wh).groupBy("fact_name").count()
    counts = {r.fact_name: r["count"] for r in rej.collect()}
    pairs = {
        "requisition": (wh.fact_requisition, "requisition_lines"),
        "purchase_order": (wh.fact_purchase_order, "purchase_order_lines"),
        "receipt": (wh.fact_inventory_receipt, "goods_receipt_lines"),
        "invoice": (wh.fact_ap_invoice, "invoice_lines"),
    }
    for name, (fact, source) in pairs.items():
        assert fact.count() + counts.get(name, 0) == s.raw(source).distinct().count(), name


def test_rejects_have_one_reason_per_line(spark):
    r = q.fact_load_rejects(spark, _dir("odd"))
    assert r.groupBy("fact_name", "source_key").count().where("count > 1").count() == 0
    assert r.where(F.col("reason").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_dimension_invariants(spark, folder):
    wh = Warehouse(Sources(spark, _dir(folder)))
    for dim, sk, bk in [(wh.dim_vendor, "vendor_sk", "vendor_bk"),
                        (wh.dim_product, "product_sk", "product_bk"),
                        (wh.dim_employee, "employee_sk", "employee_bk")]:
        n = dim.count()
        keys = sorted(r[0] for r in dim.select(sk).collect())
        assert keys == list(range(1, n + 1))
        assert dim.where("is_current").groupBy(bk).count().where("count > 1").count() == 0
        assert dim.select(bk).distinct().count() == dim.where("is_current").count()


def test_repeated_dimension_build_is_identical(spark):
    base = _dir("sf0.001")
    a = Warehouse(Sources(spark, base)).dim_product
    b = Warehouse(Sources(spark, base)).dim_product
    assert _rows(a, a.columns) == _rows(b, b.columns)


def test_equality_reports_distinct_rows_of_one_side_only(spark):
    schema = "k long, v double, note string"
    a = spark.createDataFrame([(1, 1.0, "x"), (1, 1.0, "y"), (2, None, "x"), (None, None, "x"), (3, 3.004, "x"),
                               (4, 4.0, "x"), (4, 4.0, "x")], schema)
    b = spark.createDataFrame([(1, 1.0, "z"), (2, None, "x"), (2, None, "x"), (None, None, "x"), (3, 3.001, "x"),
                               (5, None, "x")], schema)
    found = lambda **how: sorted(tuple(r) for r in quality.equality(a, b, **how).collect())
    assert found(exclude_columns=["note"], precision=2) == [("a_minus_b", 4, 4.0), ("b_minus_a", 5, None)]
    assert found(compare_columns=["k", "v"]) == [("a_minus_b", 3, 3.004), ("a_minus_b", 4, 4.0),
                                                 ("b_minus_a", 3, 3.001), ("b_minus_a", 5, None)]
    assert quality.equality(a, a.limit(0)).count() == 6 and quality.equality(a, a.union(a)).count() == 0
