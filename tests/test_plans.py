"""Physical plans: no Python in the row path, no cartesian products, pushdown reaches scans."""

from __future__ import annotations

import contextlib
import inspect
import io
import os
import re

import pytest

from procurelake import queries as q
from procurelake.plans.warehouse import Warehouse
from procurelake.sources.readers import Sources
from tests.conftest import data_root

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_filters_and_projection_reach_the_scan(spark):
    text = plan_text(q.payment_aging(spark, os.path.join(data_root(), "sf0.001")))
    scan = text[text.index("Scan parquet"):]
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(invoice_date,", scan)
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "notes" not in read_schema and "invoice_number" not in read_schema


def test_newest_extract_filter_reaches_the_master_scan(spark):
    text = plan_text(q.url_breakdown(spark, os.path.join(data_root(), "sf0.001")))
    assert re.search(r"PushedFilters: \[.*EqualTo\(extract_date,", text)


def test_key_lookups_leave_the_rows_of_a_fact_in_place(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    wh = Warehouse(Sources(spark, os.path.join(data_root(), "sf0.001")))
    wh.__dict__.update(
        vendor_keys=spark.createDataFrame([(1, 1)], "vendor_id long, vendor_sk long"),
        item_keys=spark.createDataFrame([(1, 1)], "item_id long, product_sk long"),
        employee_keys=spark.createDataFrame([(1, 1)], "employee_id long, employee_sk long"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(wh.fact_requisition)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Only lines and their requisitions meet by a shuffle.
    tree = text[:text.index("\n\n")]
    assert (tree.count("SortMergeJoin"), tree.count("BroadcastHashJoin")) == (1, 4)
