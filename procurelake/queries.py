"""Runnable jobs: one function per query, each taking (spark, base_dir).

``base_dir`` is a folder holding the source tables as ``{name}.parquet``.
Every function returns a lazy DataFrame over the whole tables; nothing is
collected.
"""

from __future__ import annotations

import hashlib
import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from procurelake.plans import (
    analytics,
    audit,
    build,
    checks,
    controls,
    dimensions,
    incremental,
    linking,
    models,
    profile,
    rejects,
    transforms,
)
from procurelake.plans.warehouse import Warehouse
from procurelake.session import ensure_checkpoint_dir
from procurelake.sources.readers import Sources, source_version
from procurelake.sources.sinks import TableStore
from procurelake.streaming import jobs as stream_jobs


_reuse: dict[tuple[int, str], Warehouse] | None = None


def reuse_warehouses(enabled: bool = True) -> None:
    """Share one built warehouse per (session, folder) between jobs of this process.

    Off by default, so every job builds what it reads.  Sessions that run
    many reports over unchanging extracts (notebooks, test suites) can turn
    it on to build each dimension once.
    """
    global _reuse
    _reuse = {} if enabled else None


def _state_root(spark: SparkSession) -> str:
    """The folder of tables and job state that outlast the session.

    Spark gives every session a folder of its own under spark.checkpoint.dir;
    what later sessions need lies beside those.
    """
    own = ensure_checkpoint_dir(spark)
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", own)


def _folder_tag(base_dir: str) -> str:
    return hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]


def table_store(spark: SparkSession, base_dir: str) -> TableStore:
    """Where the jobs over ``base_dir`` store their tables and record their loads."""
    return TableStore(spark, os.path.join(_state_root(spark), "tables", _folder_tag(base_dir)))


def _wh(spark: SparkSession, base_dir: str) -> Warehouse:
    if _reuse is None:
        return Warehouse(Sources(spark, base_dir), store=table_store(spark, base_dir))
    key = (id(spark), os.path.abspath(base_dir))
    if key not in _reuse:
        _reuse[key] = Warehouse(Sources(spark, base_dir), store=table_store(spark, base_dir))
    return _reuse[key]


# ---- dimensions -------------------------------------------------------------
def dim_vendor_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 vendor dimension rebuilt from every vendor extract, oldest first."""
    wh = _wh(spark, base_dir)
    return wh.load(wh.dim_vendor, "dim_vendor_scd2", counts=dimensions.version_counts)


def dim_product_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 product dimension rebuilt from every item extract, oldest first."""
    wh = _wh(spark, base_dir)
    return wh.load(wh.dim_product, "dim_product_scd2", counts=dimensions.version_counts)


def dim_employee_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 employee dimension rebuilt from every employee extract, oldest first."""
    wh = _wh(spark, base_dir)
    return wh.load(wh.dim_employee, "dim_employee_scd2", counts=dimensions.version_counts)


def dim_vendor_nightly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vendor dimension after one nightly load of the newest extract, with each row's action."""
    return dimensions.nightly_load(Sources(spark, base_dir), "vendor")


def vendor_change_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of each vendor code per extract and whether tracked attributes changed."""
    return dimensions.vendor_change_detection(Sources(spark, base_dir))


def dim_load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions expired, inserted, unchanged and absent per dimension and extract."""
    return dimensions.dim_load_counts(Sources(spark, base_dir))


def latest_master_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per vendor id from its newest extract, flagged when that is the last extract."""
    return dimensions.latest_master_rows(Sources(spark, base_dir))


def pii_masking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked copies of the employee and vendor dimensions (names, e-mails, contacts, tax ids).

    The setting spark.procurelake.maskingSecret keeps masked values equal from
    run to run; without it every run masks with a new random secret.
    """
    wh = _wh(spark, base_dir)
    secret = spark.conf.get("spark.procurelake.maskingSecret", None) or secrets.token_hex(16)
    return dimensions.pii_masking(wh.dim_employee, wh.dim_vendor, secret)


def location_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receiving warehouse of every item of the newest item extract."""
    return dimensions.location_routing(Sources(spark, base_dir))


# ---- facts ------------------------------------------------------------------
def fact_ap_invoice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice-line fact: conformed keys, match flags, price variance and day counts."""
    wh = _wh(spark, base_dir)
    return wh.load(wh.fact_ap_invoice, "fact_ap_invoice")


def fact_purchase_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """PO-line fact: vendor, product, buyer and approver keys, value, savings, approval days."""
    wh = _wh(spark, base_dir)
    return wh.load(wh.fact_purchase_order, "fact_purchase_order")


def fact_requisition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requisition-line fact: requester, approver, product and vendor keys, flags, totals."""
    wh = _wh(spark, base_dir)
    return wh.load(wh.fact_requisition, "fact_requisition")


def fact_inventory_receipt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posted receipt-line fact: running totals, outstanding, completeness, timing, routing."""
    wh = _wh(spark, base_dir)
    return wh.load(wh.fact_inventory_receipt, "fact_inventory_receipt")


# ---- data-quality checks ------------------------------------------------------
def dq_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices without a due date."""
    return checks.dq_not_null(Sources(spark, base_dir))


def dq_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor codes repeated in the newest vendor extract."""
    return checks.dq_unique(Sources(spark, base_dir))


def dq_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goods-receipt status values outside Posted and Reversed, with counts."""
    return checks.dq_accepted_values(Sources(spark, base_dir))


def dq_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """PO lines whose item id is in no item extract."""
    return checks.dq_relationships(Sources(spark, base_dir))


def dq_unique_combination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice and line-number pairs held by more than one row."""
    return checks.dq_unique_combination(Sources(spark, base_dir))


def dq_accepted_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """PO lines whose agreed unit price is not above zero."""
    return checks.dq_accepted_range(Sources(spark, base_dir))


def dq_not_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forbidden vendor status values present in the vendor master."""
    return checks.dq_not_accepted_values(Sources(spark, base_dir))


def dq_expression_is_true(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices received before their invoice date."""
    return checks.dq_expression_is_true(Sources(spark, base_dir))


def dq_not_empty_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor-master rows whose status is blank after trimming."""
    return checks.dq_not_empty_string(Sources(spark, base_dir))


def dq_at_least_one(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendors none of whose orders carries an expected delivery date."""
    return checks.dq_at_least_one(Sources(spark, base_dir))


def dq_not_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requisitions whose lines all suggest one single vendor."""
    return checks.dq_not_constant(Sources(spark, base_dir))


def dq_not_null_proportion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendors with under 95 % of orders carrying an expected delivery date."""
    return checks.dq_not_null_proportion(Sources(spark, base_dir))


def dq_exclusive_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor versions whose validity ranges are improper, overlap or touch."""
    return checks.dq_exclusive_ranges(_wh(spark, base_dir).dim_vendor)


def dq_sequential_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice lines not numbered one after the previous line."""
    return checks.dq_sequential_values(Sources(spark, base_dir))


def dq_equal_rowcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of PO lines and the PO fact and their difference."""
    wh = _wh(spark, base_dir)
    return checks.dq_equal_rowcount(wh.sources, wh.fact_purchase_order)


def dq_fewer_rows_than(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the receipt fact has strictly fewer rows than the receipt lines."""
    wh = _wh(spark, base_dir)
    return checks.dq_fewer_rows_than(wh.sources, wh.fact_inventory_receipt)


def dq_cardinality_equality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids whose occurrence count differs between invoices and orders."""
    return checks.dq_cardinality_equality(Sources(spark, base_dir))


def dq_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendors whose latest invoice update is more than 30 days before the check time."""
    return checks.dq_recency(Sources(spark, base_dir))


def dq_relationships_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-pending invoices whose vendor is missing from the last vendor extract."""
    return checks.dq_relationships_where(Sources(spark, base_dir))


# ---- analytics ------------------------------------------------------------------
def open_po_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """PO lines not fully received by the report date, with outstanding and lateness."""
    return analytics.open_po_backlog(Sources(spark, base_dir))


def invoice_overbilling(spark: SparkSession, base_dir: str) -> DataFrame:
    """PO lines billed for more than their posted receipts, with the excess value."""
    return analytics.invoice_overbilling(Sources(spark, base_dir))


def duplicate_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices submitted more than once by a vendor under one normalised number."""
    return analytics.duplicate_invoices(Sources(spark, base_dir))


def duplicate_vendor_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendors sharing a normalised name under different codes."""
    return analytics.duplicate_vendor_candidates(Sources(spark, base_dir))


def payment_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpaid invoices per vendor by days past due."""
    return analytics.payment_aging(Sources(spark, base_dir))


def daily_po_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and header value per day of the order period, empty days included."""
    return analytics.daily_po_volume(Sources(spark, base_dir))


def monthly_vendor_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Committed line value per vendor and order month."""
    return analytics.monthly_vendor_spend(Sources(spark, base_dir))


def approx_distinct_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and an estimate of distinct items per vendor and order month."""
    return analytics.approx_distinct_items(Sources(spark, base_dir))


def approx_lead_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile lead time per vendor."""
    return analytics.approx_lead_time_quantiles(Sources(spark, base_dir))


def line_value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histogram of PO line values with under- and overflow buckets."""
    return analytics.line_value_histogram(Sources(spark, base_dir))


def route_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle distance from every vendor to every current warehouse."""
    return analytics.route_distances(Sources(spark, base_dir))


def url_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path and ref parameter of each vendor website."""
    return analytics.url_breakdown(Sources(spark, base_dir))


def safe_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received plus invoiced and ordered minus received per PO line, NULL as zero."""
    return analytics.safe_totals(Sources(spark, base_dir))


def safe_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoiced over agreed unit price per invoice line, NULL for zero or unknown prices."""
    return analytics.safe_ratios(Sources(spark, base_dir))


def hash_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """MD5 surrogate key of each invoice line's identifying fields."""
    return analytics.hash_keys(Sources(spark, base_dir))


def top_vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten vendor ids with most purchase orders."""
    return analytics.top_vendors(Sources(spark, base_dir))


def deduplicate_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recently updated invoice per vendor and exact invoice number."""
    return analytics.deduplicate_invoices(Sources(spark, base_dir))


# ---- generic transforms -----------------------------------------------------
def select_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase orders without free-text columns, renamed with a prefix."""
    return transforms.select_star(Sources(spark, base_dir))


def blank_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vendor master with empty strings turned into NULL."""
    return transforms.blank_to_null(Sources(spark, base_dir))


def pivot_receipt_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goods receipts per month, one count column per status."""
    return transforms.pivot_receipt_status(Sources(spark, base_dir))


def unpivot_po_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order date, expected delivery and status of each order as field/value rows."""
    return transforms.unpivot_po_dates(Sources(spark, base_dir))


def union_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requisition and PO lines unioned over the superset of their columns."""
    return transforms.union_relations(Sources(spark, base_dir))


def union_by_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """All source tables whose name matches a pattern, unioned by column name."""
    return transforms.union_by_pattern(Sources(spark, base_dir))


def source_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values per column of every source table."""
    return profile.source_profile(Sources(spark, base_dir))


# ---- financial controls ---------------------------------------------------------
def goods_received_not_invoiced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-end accrual per vendor for goods received but not yet billed."""
    return controls.goods_received_not_invoiced(Sources(spark, base_dir))


def invoice_payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices against cleared payments, and payments without an invoice."""
    return controls.invoice_payment_reconciliation(Sources(spark, base_dir))


def payables_rollforward(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening and closing payables per vendor and month."""
    return controls.payables_rollforward(Sources(spark, base_dir))


def po_to_payment_cycle_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th-percentile days of each purchase-to-pay stage per vendor."""
    return controls.po_to_payment_cycle_time(Sources(spark, base_dir))


def duty_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees with two or more conflicting roles on one purchase order."""
    return controls.duty_conflicts(Sources(spark, base_dir))


def item_abc_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items classed A, B or C by their share of committed spend."""
    return controls.item_abc_classes(Sources(spark, base_dir))


def reporting_line_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Committed spend of every employee and of all who report to them."""
    return controls.reporting_line_spend(Sources(spark, base_dir))


def document_number_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of document numbers, with numbers missing between them and used twice."""
    return controls.document_number_gaps(Sources(spark, base_dir))


def vendor_version_at_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vendor version valid on each order's date, next to the current one."""
    wh = _wh(spark, base_dir)
    return controls.vendor_version_at_order(wh.sources, wh.dim_vendor)


# ---- incremental loads, quarantine, nightly build and audit -------------------
def fact_ap_invoice_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice fact merged incrementally from invoices updated after the mark."""
    return incremental.fact_ap_invoice_merge(_wh(spark, base_dir))


def fact_purchase_order_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """PO fact merged incrementally from orders dated after the mark."""
    return incremental.fact_purchase_order_merge(_wh(spark, base_dir))


def fact_requisition_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requisition fact merged incrementally from requisitions updated after the mark."""
    return incremental.fact_requisition_merge(_wh(spark, base_dir))


def fact_inventory_receipt_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt fact with every PO line touched after the mark recomputed."""
    return incremental.fact_inventory_receipt_merge(_wh(spark, base_dir))


def nightly_fact_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three incremental loads in a row of each fact, from an empty table on, and what each did."""
    return incremental.nightly_fact_loads(_wh(spark, base_dir), f"nights-{uuid.uuid4().hex}")


def dq_equality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows where the merged invoice fact and the full reload differ."""
    wh = _wh(spark, base_dir)
    return checks.dq_equality(incremental.fact_ap_invoice_merge(wh), wh.fact_ap_invoice)


def fact_load_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every source line a fact load drops, with its first failing check."""
    return rejects.fact_load_rejects(_wh(spark, base_dir))


def _build_for(spark: SparkSession, base_dir: str) -> build.WarehouseBuild:
    # The run id follows the source files, so a repeated call resumes the same
    # run and a changed file starts a new one.
    root = os.path.join(_state_root(spark), "warehouse")
    run_id = f"nightly-{source_version(spark, base_dir)}"
    return build.WarehouseBuild(spark, base_dir, root, run_id)


def warehouse_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build (or resume) the whole warehouse and publish its views; rows per table."""
    b = _build_for(spark, base_dir)
    counts = b.run()
    b.publish_views()
    return counts


def dq_warehouse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, current-version, unknown-member and orphan checks over the built warehouse."""
    b = _build_for(spark, base_dir)
    b.run()
    tables = {t: spark.read.parquet(b.table_path(t)) for t, _ in build.STEPS}
    return audit.warehouse_audit(tables, Sources(spark, base_dir).raw("warehouse_locations"))


# ---- streams, case linking, models ------------------------------------------------
def _work_dir(spark: SparkSession, base_dir: str, job: str) -> str:
    # Keyed by the source folder, so a repeated call resumes the same job, in a
    # later session too.
    return os.path.join(_state_root(spark), "jobs", f"{job}-{_folder_tag(base_dir)}")


def receipt_stream_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream: posted quantity, line count and last receipt date per PO line."""
    sink, ckpt = stream_jobs.stream_folders(_work_dir(spark, base_dir, "streams"),
                                            "receipt_stream_totals")
    return stream_jobs.receipt_stream_totals(
        spark, stream_jobs.landing_glob(base_dir, "goods_receipt_lines"),
        Sources(spark, base_dir).raw("goods_receipts"), sink, ckpt)


def invoice_status_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream: latest state of each invoice, upserted by reference."""
    sink, ckpt = stream_jobs.stream_folders(_work_dir(spark, base_dir, "streams"),
                                            "invoice_status_stream_upsert")
    return stream_jobs.invoice_status_stream_upsert(
        spark, stream_jobs.landing_glob(base_dir, "invoices"), sink, ckpt)


def weekly_late_deliveries_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream: receipts and late receipts per vendor and receipt week."""
    sink, ckpt = stream_jobs.stream_folders(_work_dir(spark, base_dir, "streams"),
                                            "weekly_late_deliveries_stream")
    orders = stream_jobs.receipt_orders_lookup(Sources(spark, base_dir))
    return stream_jobs.weekly_late_deliveries_stream(
        spark, stream_jobs.landing_glob(base_dir, "goods_receipts"), orders, sink, ckpt)


def procurement_case_linking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped into procurement cases by their references."""
    return linking.procurement_case_linking(Sources(spark, base_dir))


def invoice_dispute_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dispute probability for invoices of the scoring period (model saved)."""
    path = os.path.join(_work_dir(spark, base_dir, "models"), "invoice_dispute")
    scores, _ = models.invoice_dispute_model(Sources(spark, base_dir), path)
    return scores


def delivery_delay_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late-delivery probability for receipts of the scoring period (model saved)."""
    path = os.path.join(_work_dir(spark, base_dir, "models"), "delivery_delay")
    scores, _ = models.delivery_delay_model(Sources(spark, base_dir), path)
    return scores


# ---- supplier and spend controls ----------------------------------------------------
def vendor_on_time_in_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time, in-full and OTIF PO lines per vendor and due month."""
    return analytics.vendor_on_time_in_full(Sources(spark, base_dir))


def three_way_match_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice lines failing a recomputed price and quantity match."""
    return analytics.three_way_match_exceptions(Sources(spark, base_dir))


def item_price_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreed unit price per vendor, item and order date against the previous and first date."""
    return analytics.item_price_drift(Sources(spark, base_dir))


def suggested_vendor_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """PO lines from requisitions per vendor and month, following or leaving the suggested vendor."""
    return analytics.suggested_vendor_compliance(Sources(spark, base_dir))
