"""Jobs without a SQL statement, checked against brute force, tolerances or laws."""

from __future__ import annotations

import math
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from procurelake import queries as q
from procurelake.operators.graph import connected_components
from procurelake.operators.keys import assign_dense_keys
from procurelake.plans import audit, build, linking, models
from procurelake.plans.analytics import posted_receipt_orders
from procurelake.plans.warehouse import Warehouse
from procurelake.sources.readers import Sources
from tests.conftest import data_root


def _dir(folder):
    return os.path.join(data_root(), folder)


# ---- dense keys and connected components ------------------------------------------
def test_dense_keys_follow_the_order_across_many_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 5000).alias("v"))
    keyed = assign_dense_keys(df, "k", ["v"], start=10)
    got = sorted((r.v, r.k) for r in keyed.collect())
    assert got == [(v, v + 10) for v in range(5000)]


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_on_a_long_chain_and_stars(spark):
    # A made-up graph: a 300-node chain, two stars and a cycle.
    edges = [(i, i + 1) for i in range(300)]
    edges += [(1000, 1000 + j) for j in range(1, 50)] + [(2000 + j, 2000) for j in range(1, 30)]
    edges += [(5000, 5001), (5001, 5002), (5002, 5000), (5002, 5002)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    nodes = {n for e in edges for n in e}
    assert got == _union_find(edges, nodes)


def test_case_linking_matches_union_find(spark):
    s = Sources(spark, _dir("sf0.01"))
    got = {(r.doc_type, r.doc_id): (r.case_id, r.case_size)
           for r in linking.procurement_case_linking(s).collect()}
    scale = linking.RANK_SCALE
    rank = dict((t, r) for t, r in linking.DOC_TYPES)
    req = {r[0] for r in s.raw("requisitions").select("requisition_id").collect()}
    po = {r.po_id: r.requisition_id for r in s.raw("purchase_orders").collect()}
    pol = {r.po_line_id: r.po_id for r in s.raw("purchase_order_lines").collect()}
    gr = {r.gr_id: r.po_id for r in s.raw("goods_receipts").collect()}
    inv = {r.invoice_id: r.po_id for r in s.raw("invoices").collect()}
    nodes = ([rank["requisition"] * scale + i for i in req] + [2 * scale + i for i in po]
             + [3 * scale + i for i in gr] + [4 * scale + i for i in inv])
    edges = [(2 * scale + p, scale + r) for p, r in po.items() if r in req]
    edges += [(3 * scale + g, 2 * scale + p) for g, p in gr.items() if p in po]
    edges += [(4 * scale + i, 2 * scale + p) for i, p in inv.items() if p in po]
    for r in s.raw("goods_receipt_lines").collect():
        p = pol.get(r.po_line_id)
        if r.gr_id in gr and p in po:
            edges.append((3 * scale + r.gr_id, 2 * scale + p))
    for r in s.raw("invoice_lines").collect():
        p = pol.get(r.po_line_id)
        if r.invoice_id in inv and p in po:
            edges.append((4 * scale + r.invoice_id, 2 * scale + p))
    comp = _union_find(edges, nodes)
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    names = {1: "requisition", 2: "purchase_order", 3: "goods_receipt", 4: "invoice"}
    want = {(names[n // scale], n % scale): (comp[n], sizes[comp[n]]) for n in nodes}
    assert got == want


# ---- approximate aggregates within their error bounds ------------------------------
def test_approx_distinct_items_within_bounds(spark):
    base = _dir("sf0.1")
    s = Sources(spark, base)
    got = {(r.vendor_id, r.order_month): r for r in q.approx_distinct_items(spark, base).collect()}
    po = s.raw("purchase_orders").select("po_id", "vendor_id", "po_date")
    exact = (s.raw("purchase_order_lines").join(po, "po_id")
             .groupBy("vendor_id", F.date_format("po_date", "yyyy-MM").alias("order_month"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("item_id").alias("d")).collect())
    assert len(exact) == len(got)
    within5 = 0
    for r in exact:
        g = got[(r.vendor_id, r.order_month)]
        assert g.line_count == r.n
        err = abs(g.approx_items - r.d) / max(r.d, 1)
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


def test_lead_time_quantiles_within_rank_error(spark):
    base = _dir("sf0.1")
    s = Sources(spark, base)
    got = {r.vendor_id: r for r in q.approx_lead_time_quantiles(spark, base).collect()}
    values = defaultdict(list)
    for r in (posted_receipt_orders(s)
              .select("vendor_id", F.datediff("receipt_date", "po_date").alias("lead")).collect()):
        values[r.vendor_id].append(r.lead)
    assert set(values) == set(got)
    for v, vals in values.items():
        vals.sort()
        n = len(vals)
        g = got[v]
        assert g.receipts == n
        slack = max(1, math.ceil(0.01 * n))
        for p, val in ((0.5, g.p50_lead_days), (0.9, g.p90_lead_days)):
            target = math.ceil(p * n)
            lo = vals.index(val) + 1
            hi = n - vals[::-1].index(val)
            assert lo - slack <= target <= hi + slack, (v, p, val)


# ---- models reach their quality bar on held-out rows ----------------------------
def test_models_beat_their_quality_bar(spark):
    s = Sources(spark, _dir("sf0.1"))
    scores, auc = models.invoice_dispute_model(s)
    assert auc >= 0.75
    assert scores.where((F.col("dispute_probability") < 0) | (F.col("dispute_probability") > 1)).count() == 0
    n_scoring = s.raw("invoices").where(F.col("invoice_date") >= F.lit(models.SPLIT_DATE)).count()
    assert scores.count() == n_scoring
    _, auc2 = models.delivery_delay_model(s)
    assert auc2 >= 0.65


# ---- warehouse build, resume and audit ------------------------------------------------
def test_build_resumes_without_rewriting_finished_steps(spark):
    base = _dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = build.WarehouseBuild(spark, base, root, "r1")
    first.run(stop_after="dim_product_scd2")
    done_path = first.table_path("dim_vendor_scd2")
    stamp = os.path.getmtime(done_path)
    resumed = build.WarehouseBuild(spark, base, root, "r1")
    counts = {r.table_name: r.row_count for r in resumed.run().collect()}
    assert os.path.getmtime(done_path) == stamp
    assert resumed.load_ts == first.load_ts
    fresh = build.WarehouseBuild(spark, base, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "r2")
    assert counts == {r.table_name: r.row_count for r in fresh.run().collect()}
    assert len(counts) == 8 and all(v > 0 for v in counts.values())
    for table, _ in build.STEPS:
        assert spark.read.parquet(resumed.table_path(table)).count() == counts[table]


def test_audit_reports_every_check(spark):
    base = _dir("sf0.001")
    wh = Warehouse(Sources(spark, base))
    tables = {"dim_date": wh.dim_date, "dim_vendor_scd2": wh.dim_vendor,
              "dim_product_scd2": wh.dim_product, "dim_employee_scd2": wh.dim_employee,
              "fact_requisition": wh.fact_requisition, "fact_purchase_order": wh.fact_purchase_order,
              "fact_inventory_receipt": wh.fact_inventory_receipt,
              "fact_ap_invoice": wh.fact_ap_invoice}
    rows = audit.warehouse_audit(tables, wh.locations).collect()
    keys = {(r.table_name, r.check_name, r.column_name) for r in rows}
    assert len(keys) == len(rows)
    assert ("fact_ap_invoice", "unique", "invoice_bk,invoice_line_number") in keys
    assert ("dim_vendor_scd2", "one_current", "vendor_bk") in keys
    assert ("fact_inventory_receipt", "orphan", "location_sk") in keys
    for r in rows:
        if r.check_name in ("unique", "one_current", "orphan"):
            assert r.failures == 0, r
        assert r.status == ("pass" if r.failures == 0 else "warn" if r.check_name == "sentinel"
                            else "error")


def test_audit_finds_planted_orphans_and_duplicates(spark):
    base = _dir("sf0.001")
    wh = Warehouse(Sources(spark, base))
    fact = wh.fact_ap_invoice
    # A made-up broken copy: one row repeated and one vendor key pointing nowhere.
    broken = fact.unionByName(fact.limit(1)).withColumn(
        "vendor_sk", F.when(F.col("invoice_line_number") == 1, F.lit(999999)).otherwise(F.col("vendor_sk")))
    tables = {"dim_date": wh.dim_date, "dim_vendor_scd2": wh.dim_vendor,
              "dim_product_scd2": wh.dim_product, "dim_employee_scd2": wh.dim_employee,
              "fact_requisition": wh.fact_requisition, "fact_purchase_order": wh.fact_purchase_order,
              "fact_inventory_receipt": wh.fact_inventory_receipt, "fact_ap_invoice": broken}
    rows = {(r.table_name, r.check_name, r.column_name): r
            for r in audit.warehouse_audit(tables, wh.locations).collect()}
    assert rows[("fact_ap_invoice", "unique", "invoice_bk,invoice_line_number")].failures == 2
    orphan = rows[("fact_ap_invoice", "orphan", "vendor_sk")]
    assert orphan.failures > 0 and orphan.status == "error"


def test_audit_counts_key_values_before_it_looks_them_up(spark):
    wh = Warehouse(Sources(spark, _dir("sf0.001")))
    tables = {"dim_date": wh.dim_date, "dim_vendor_scd2": wh.dim_vendor,
              "dim_product_scd2": wh.dim_product, "dim_employee_scd2": wh.dim_employee,
              **{fact: getattr(wh, fact) for fact in audit.FACT_KEYS}}
    plan = audit.warehouse_audit(tables, wh.locations)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    values = [i for i, line in enumerate(plan) if "Generate explode" in line and "_ref" in line]
    assert len(values) == len(audit.FACT_KEYS)
    for i in values:
        above = next(line for line in reversed(plan[:i]) if "Aggregate" in line or "Join" in line)
        assert "Aggregate" in above


# ---- masking and duplicate detection laws ------------------------------------------
def test_pii_masking_properties(spark):
    base = _dir("sf0.01")
    wh = Warehouse(Sources(spark, base))
    masked = q.pii_masking(spark, base)
    orig = (wh.dim_employee.select(F.lit("employee").alias("dimension"), F.col("employee_sk").alias("sk"),
                                   F.col("full_name").alias("o1"), F.col("email").alias("o2"))
            .unionByName(wh.dim_vendor.select(F.lit("vendor").alias("dimension"),
                                              F.col("vendor_sk").alias("sk"),
                                              F.col("contact_name").alias("o1"),
                                              F.col("tax_id").alias("o2"))))
    j = masked.join(orig, ["dimension", "sk"]).collect()
    assert len(j) == masked.count() == orig.count()
    seen = defaultdict(set)
    for r in j:
        for o, m, col in ((r.o1, r.masked_1, 1), (r.o2, r.masked_2, 2)):
            assert (o is None) == (m is None)
            if o is not None and o not in ("", "Unknown"):
                assert m != o
            seen[(r.dimension, col, o)].add(m)
    assert all(len(v) == 1 for v in seen.values())


def test_duplicate_invoices_ignore_case_and_surrounding_space(spark):
    s = Sources(spark, _dir("sf0.01"))
    base = q.duplicate_invoices(spark, _dir("sf0.01"))
    from procurelake.plans import analytics
    inv = s.raw("invoices").withColumn(
        "invoice_number", F.concat(F.lit("  "), F.upper("invoice_number"), F.lit("\t")))

    class Shifted:
        spark = s.spark

        def clean(self, name):
            return inv

    got = analytics.duplicate_invoices(Shifted()).drop("normalised_number")
    assert sorted(map(tuple, got.collect())) == sorted(
        map(tuple, base.drop("normalised_number").collect()))
