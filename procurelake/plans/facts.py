"""The four fact loads, each a full reload from the source extracts.

Shared rules: exact source repeats count once; master data comes from each
master table's newest extract; required parents are inner joins (orphans
drop, see :mod:`procurelake.plans.rejects` for the quarantine); optional
parents are left joins whose surrogate key falls back to -1; date keys are
computed in place (0 outside the calendar); money rounds once to cents,
ties away from zero.

Key lookups are sent to every executor while they are small enough.  Headers
get their keys before their lines multiply them, and lines meet the headers
last, so that the rows shuffled between the joins stay narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelake.functions.columns import (
    UNKNOWN_SK,
    date_key,
    days_between,
    money,
    ntz_lit,
    sk_or_unknown,
)
from procurelake.operators.lookups import left_join_nulls_apart, left_join_spread_nulls, prefilter
from procurelake.plans.dimensions import location_lookup, routed_location_bk
from procurelake.sources.folders import Layout
from procurelake.sources.readers import distinct_rows

POSTED = "Posted"

# Where the stored facts keep their rows.  Receipt rows of one PO line change together.
LAYOUTS = {
    "fact_requisition": Layout(("requisition_line_bk",), "requisition_date_sk"),
    "fact_purchase_order": Layout(("po_bk", "po_line_number"), "po_date_sk"),
    "fact_inventory_receipt": Layout(("gr_line_id",), "receipt_date_sk", ("po_line_id",)),
    "fact_ap_invoice": Layout(("invoice_bk", "invoice_line_number"), "invoice_date_sk"),
}


def _load_stamp(wh) -> Column:
    return ntz_lit(wh.load_ts).alias("dw_load_datetime")


def _keys(df: DataFrame, id_col: str, sk_name: str, prefix: str) -> DataFrame:
    """Rename a lookup so several roles of one dimension can join the same fact."""
    return df.select(F.col(id_col).alias(f"{prefix}_id"), F.col(sk_name).alias(f"{prefix}_sk"))


# ---------------------------------------------------------------------------
# Invoice lines
# ---------------------------------------------------------------------------
FACT_AP_INVOICE_COLUMNS = [
    "invoice_bk", "vendor_invoice_number", "invoice_line_number", "po_bk",
    "invoice_date_sk", "received_date_sk", "due_date_sk", "vendor_sk", "product_sk",
    "invoice_status", "match_status", "is_match_passed", "is_disputed", "is_paid",
    "quantity_billed", "invoiced_unit_price", "po_unit_price", "invoice_line_total",
    "po_line_amount", "price_variance", "price_variance_pct", "days_until_due",
    "days_invoice_to_receive", "dw_load_datetime",
]


def fact_ap_invoice(wh, invoices: DataFrame | None = None) -> DataFrame:
    """Invoice-line fact: conformed keys, match flags, price variance, day counts.

    ``invoices`` restricts the load to some invoice headers (incremental
    loads); by default every invoice is loaded.
    """
    s = wh.sources
    inv = (invoices if invoices is not None else s.clean("invoices")).select(
        "invoice_id", "internal_invoice_ref", "invoice_number", "vendor_id",
        "invoice_date", "received_date", "due_date", "invoice_status", "match_status")
    lines, pol = s.raw("invoice_lines"), s.clean("purchase_order_lines")
    if invoices is not None:
        lines = prefilter(lines, invoices, "invoice_id")
        pol = prefilter(pol, lines, "po_line_id")
    lines = distinct_rows(lines, "invoice_lines", by="po_line_id").select(
        "invoice_id", "line_number", "po_line_id", F.col("item_id").alias("line_item_id"),
        "quantity_billed", "invoiced_unit_price")
    pol = pol.select("po_line_id", F.col("po_id").alias("pol_po_id"), "agreed_unit_price")
    po = s.clean("purchase_orders").select(F.col("po_id").alias("pol_po_id"), "po_number")
    wh.prepare("vendor_keys", "item_keys")
    vendors = wh.joinable("vendor_keys").select("vendor_id", "vendor_sk")
    items = wh.joinable("item_keys").select(F.col("item_id").alias("line_item_id"), "product_sk")

    j = (lines.join(items, "line_item_id")
         .join(pol, "po_line_id")
         .join(po, "pol_po_id")
         .join(inv.join(vendors, "vendor_id"), "invoice_id"))

    invoiced = F.col("invoiced_unit_price")
    agreed = F.col("agreed_unit_price")
    billed = F.col("quantity_billed")
    pct = F.when(agreed != 0, F.round((invoiced - agreed) / agreed * 100, 4))
    return j.select(
        F.col("internal_invoice_ref").alias("invoice_bk"),
        F.col("invoice_number").alias("vendor_invoice_number"),
        F.col("line_number").alias("invoice_line_number"),
        F.col("po_number").alias("po_bk"),
        date_key("invoice_date").alias("invoice_date_sk"),
        date_key("received_date").alias("received_date_sk"),
        date_key("due_date").alias("due_date_sk"),
        F.col("vendor_sk"), F.col("product_sk"),
        "invoice_status", "match_status",
        (F.col("match_status") == "Matched").alias("is_match_passed"),
        (F.col("invoice_status") == "Disputed").alias("is_disputed"),
        (F.col("invoice_status") == "Paid").alias("is_paid"),
        billed, invoiced, agreed.alias("po_unit_price"),
        money(billed * invoiced).alias("invoice_line_total"),
        money(billed * agreed).alias("po_line_amount"),
        money((invoiced - agreed) * billed).alias("price_variance"),
        # A percent beyond decimal(8,4) would abort the whole load; keep it NULL instead.
        pct.try_cast(T.DecimalType(8, 4)).alias("price_variance_pct"),
        days_between("due_date", "invoice_date").alias("days_until_due"),
        days_between("received_date", "invoice_date").alias("days_invoice_to_receive"),
        _load_stamp(wh),
    )


# ---------------------------------------------------------------------------
# Purchase-order lines
# ---------------------------------------------------------------------------
def fact_purchase_order(wh, purchase_orders: DataFrame | None = None) -> DataFrame:
    """PO-line fact: vendor, product, buyer and approver keys, value, savings, days."""
    s = wh.prepare().sources
    po = (purchase_orders if purchase_orders is not None else s.clean("purchase_orders")).select(
        "po_id", "po_number", F.col("requisition_id").alias("po_requisition_id"),
        "vendor_id", F.col("ordered_by_id").alias("buyer_id"),
        F.col("approved_by_id").alias("approver_id"), "po_date", "expected_delivery",
        "po_status")
    pol = s.clean("purchase_order_lines")
    if purchase_orders is not None:
        pol = prefilter(pol, purchase_orders, "po_id")
    pol = pol.select(
        "po_id", "line_number", "requisition_line_id", "item_id", "quantity",
        "agreed_unit_price")
    req = s.clean("requisitions").select(
        F.col("requisition_id").alias("po_requisition_id"), "requisition_number",
        "requisition_date")
    rl = s.clean("requisition_lines").select("requisition_line_id", "estimated_unit_price")

    employees = wh.joinable("employee_keys")
    po = (po.join(wh.joinable("vendor_keys").select("vendor_id", "vendor_sk"), "vendor_id")
          .join(_keys(employees, "employee_id", "employee_sk", "buyer"), "buyer_id"))
    # Direct orders carry no requisition: spread those NULL keys over the join.
    po = left_join_spread_nulls(po, _keys(employees, "employee_id", "employee_sk", "approver"), "approver_id")
    po = left_join_spread_nulls(po.drop("vendor_id", "buyer_id", "approver_id"), req, "po_requisition_id")
    pol = pol.join(wh.joinable("item_keys").select("item_id", "product_sk"), "item_id").drop("item_id")
    j = left_join_nulls_apart(pol, rl, "requisition_line_id").join(po, "po_id")

    qty = F.col("quantity")
    agreed = F.col("agreed_unit_price")
    est = F.col("estimated_unit_price")
    return j.select(
        F.col("po_number").alias("po_bk"),
        F.col("line_number").alias("po_line_number"),
        F.col("requisition_number").alias("requisition_bk"),
        date_key("po_date").alias("po_date_sk"),
        date_key("expected_delivery").alias("expected_delivery_sk"),
        "vendor_sk", "product_sk",
        F.col("buyer_sk").alias("buyer_employee_sk"),
        sk_or_unknown("approver_sk").alias("approver_employee_sk"),
        "po_status",
        qty.alias("quantity_ordered"), agreed,
        money(qty * agreed).alias("po_line_total"),
        est,
        money((est - agreed) * qty).alias("price_savings_vs_estimate"),
        days_between("po_date", "requisition_date").alias("approval_duration_days"),
        _load_stamp(wh),
    )


# ---------------------------------------------------------------------------
# Requisition lines
# ---------------------------------------------------------------------------
APPROVAL_STATUSES = ("Approved", "Rejected", "Converted")


def fact_requisition(wh, requisitions: DataFrame | None = None) -> DataFrame:
    """Requisition-line fact: requester, approver, product, suggested vendor, flags."""
    s = wh.prepare().sources
    req = (requisitions if requisitions is not None else s.clean("requisitions")).select(
        "requisition_id", "requisition_number", F.col("requested_by_id").alias("requester_id"),
        F.col("approved_by_id").alias("approver_id"), "requisition_date", "required_by_date",
        "requisition_status", "updated_at")
    rl = s.clean("requisition_lines")
    if requisitions is not None:
        rl = prefilter(rl, requisitions, "requisition_id")
    rl = rl.select(
        "requisition_line_id", "requisition_id", "item_id", "quantity",
        "estimated_unit_price", F.col("suggested_vendor_id").alias("vendor_id"))

    employees = wh.joinable("employee_keys")
    req = req.join(_keys(employees, "employee_id", "employee_sk", "requester"), "requester_id")
    rl = rl.join(wh.joinable("item_keys").select("item_id", "product_sk"), "item_id")
    # Pending requisitions have no approver and many lines suggest no vendor.
    req = left_join_spread_nulls(req, _keys(employees, "employee_id", "employee_sk", "approver"), "approver_id")
    rl = left_join_spread_nulls(rl, wh.joinable("vendor_keys").select("vendor_id", "vendor_sk"), "vendor_id")
    j = rl.join(req, "requisition_id")

    status = F.col("requisition_status")
    return j.select(
        F.col("requisition_number").alias("requisition_bk"),
        F.col("requisition_line_id").alias("requisition_line_bk"),
        date_key("requisition_date").alias("requisition_date_sk"),
        date_key("required_by_date").alias("required_by_date_sk"),
        F.col("requester_sk").alias("requestor_employee_sk"),
        sk_or_unknown("approver_sk").alias("approver_employee_sk"),
        "product_sk",
        sk_or_unknown("vendor_sk").alias("suggested_vendor_sk"),
        "requisition_status",
        status.isin("Approved", "Converted").alias("is_approved"),
        (status == "Rejected").alias("is_rejected"),
        (status == "Converted").alias("is_converted_to_po"),
        F.col("quantity").alias("quantity_requested"),
        "estimated_unit_price",
        money(F.col("quantity") * F.col("estimated_unit_price")).alias("estimated_line_total"),
        F.when(status.isin(*APPROVAL_STATUSES),
               days_between(F.to_date("updated_at"), "requisition_date"))
        .alias("approval_duration_days"),
        _load_stamp(wh),
    )


# ---------------------------------------------------------------------------
# Goods-receipt lines
# ---------------------------------------------------------------------------
FACT_RECEIPT_COLUMNS = [
    "gr_line_id", "gr_bk", "po_bk", "receipt_date_sk", "expected_delivery_sk", "vendor_sk",
    "product_sk", "location_sk", "received_by_employee_sk", "gr_status", "quantity_ordered",
    "quantity_this_receipt", "cumulative_qty_received", "quantity_outstanding",
    "receipt_completeness_pct", "lead_time_days", "delivery_variance_days",
    "dw_load_datetime",
]


def posted_receipt_lines(wh, receipts: DataFrame | None = None, po_lines: DataFrame | None = None) -> DataFrame:
    """Lines of posted receipts with their running received quantity per PO line.

    The running total covers every posted line of the PO line, including lines
    later dropped by the fact's joins, ordered by receipt date, receipt and line.
    It is partitioned by PO line, which the join to the PO line then reuses.
    ``po_lines`` narrows the result to some PO lines, each with its whole history.
    """
    s = wh.sources
    gr = (receipts if receipts is not None else s.clean("goods_receipts"))
    gr = gr.where(F.col("gr_status") == POSTED).select(
        "gr_id", "gr_number", "received_by_id", "receipt_date")
    lines = s.raw("goods_receipt_lines")
    if po_lines is not None:
        lines = prefilter(lines, po_lines, "po_line_id")
    lines = distinct_rows(lines, "goods_receipt_lines", by="gr_id").select(
        "gr_line_id", "gr_id", "po_line_id", "quantity_received")
    posted = lines.join(gr, "gr_id")
    w = (Window.partitionBy("po_line_id").orderBy("receipt_date", "gr_id", "gr_line_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # 18 digits are shuffled as one number, more as bytes.
    posted = posted.withColumn("cumulative", F.sum("quantity_received").over(w).cast(T.DecimalType(18, 3)))
    return posted if po_lines is None else posted.join(po_lines, "po_line_id", "left_semi")


def receipt_fact_rows(wh, posted: DataFrame, po_lines: DataFrame | None = None) -> DataFrame:
    """Receipt fact rows (plus ``po_line_id``) from posted lines with running totals.

    ``po_lines`` are the PO lines that ``posted`` was narrowed to.
    """
    s = wh.prepare().sources
    pol = s.clean("purchase_order_lines")
    if po_lines is not None:
        pol = prefilter(pol, po_lines, "po_line_id")
    pol = pol.select(
        "po_line_id", "po_id", "item_id", F.col("quantity").alias("quantity_ordered"))
    po = s.clean("purchase_orders").select("po_id", "po_number", "vendor_id", "po_date",
                                           "expected_delivery")
    items = wh.joinable("item_keys").select("item_id", "product_sk", "item_code", "item_category")
    # The keys replace the item's texts before the lines are shuffled to their orders.
    lines = (posted.join(pol, "po_line_id")
             .join(items, "item_id")
             .join(_keys(wh.joinable("employee_keys"), "employee_id", "employee_sk", "received_by"),
                   "received_by_id")
             .withColumn("location_bk", routed_location_bk("item_category", "item_code"))
             .join(location_lookup(s), "location_bk", "left"))
    j = lines.join(po.join(wh.joinable("vendor_keys").select("vendor_id", "vendor_sk"), "vendor_id"), "po_id")

    ordered = F.col("quantity_ordered")
    cum = F.col("cumulative")
    pct = F.round(F.try_divide(cum, ordered) * 100, 2)
    return j.select(
        "po_line_id",
        "gr_line_id",
        F.col("gr_number").alias("gr_bk"),
        F.col("po_number").alias("po_bk"),
        date_key("receipt_date").alias("receipt_date_sk"),
        date_key("expected_delivery").alias("expected_delivery_sk"),
        "vendor_sk", "product_sk",
        F.coalesce("location_sk", F.lit(UNKNOWN_SK)).cast("int").alias("location_sk"),
        F.col("received_by_sk").alias("received_by_employee_sk"),
        F.lit(POSTED).alias("gr_status"),
        ordered,
        F.col("quantity_received").alias("quantity_this_receipt"),
        cum.cast(T.DecimalType(10, 3)).alias("cumulative_qty_received"),
        (ordered - cum).cast(T.DecimalType(10, 3)).alias("quantity_outstanding"),
        # NULL when nothing was ordered or the percent no longer fits decimal(5,2).
        F.when(F.abs(pct) < 1000, pct).cast(T.DecimalType(5, 2))
        .alias("receipt_completeness_pct"),
        days_between("receipt_date", "po_date").alias("lead_time_days"),
        days_between("receipt_date", "expected_delivery").alias("delivery_variance_days"),
        _load_stamp(wh),
    )


def fact_inventory_receipt(wh) -> DataFrame:
    """Posted goods-receipt-line fact with running totals, completeness and routing."""
    return receipt_fact_rows(wh, posted_receipt_lines(wh)).select(*FACT_RECEIPT_COLUMNS)


# ---------------------------------------------------------------------------
# The same results in plain SQL over the source tables (used by the tests).
# Load times are the run's clock, so these statements leave dw_load_datetime out.
# ---------------------------------------------------------------------------
def _date_key_sql(d: str) -> str:
    return (f"CAST(CASE WHEN {d} BETWEEN DATE '2024-01-01' AND DATE '2027-12-31' "
            f"THEN year({d}) * 10000 + month({d}) * 100 + day({d}) ELSE 0 END AS INTEGER)")


def _div_round_sql(num: str, den: str) -> str:
    """Integer num / den rounded half away from zero, in exact HUGEINT arithmetic."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return f"(sign({n}) * sign({d}) * ((abs({n}) * 2 + abs({d})) // (2 * abs({d}))))"


def _lookups_sql() -> str:
    from procurelake.plans.dimensions import DIM_EMPLOYEE_SQL, DIM_PRODUCT_SQL, DIM_VENDOR_SQL
    latest = "extract_date = (SELECT max(extract_date) FROM {t})"
    return f"""
dv AS ({DIM_VENDOR_SQL}), dp AS ({DIM_PRODUCT_SQL}), de AS ({DIM_EMPLOYEE_SQL}),
vk AS (SELECT v.vendor_id, coalesce(d.vendor_sk, -1) AS vendor_sk
       FROM (SELECT DISTINCT vendor_id, vendor_code FROM vendor_master
             WHERE {latest.format(t='vendor_master')}) v
       LEFT JOIN (SELECT vendor_bk, vendor_sk FROM dv WHERE is_current) d ON d.vendor_bk = v.vendor_code),
ik AS (SELECT i.item_id, i.item_code, i.item_category, coalesce(d.product_sk, -1) AS product_sk
       FROM (SELECT DISTINCT item_id, item_code, item_category FROM item_master
             WHERE {latest.format(t='item_master')}) i
       LEFT JOIN (SELECT product_bk, product_sk FROM dp WHERE is_current) d ON d.product_bk = i.item_code),
ek AS (SELECT e.employee_id, coalesce(d.employee_sk, -1) AS employee_sk
       FROM (SELECT DISTINCT employee_id, employee_code FROM employees
             WHERE {latest.format(t='employees')}) e
       LEFT JOIN (SELECT employee_bk, employee_sk FROM de WHERE is_current) d
         ON d.employee_bk = e.employee_code)"""


FACT_AP_INVOICE_SQL = f"""
WITH {_lookups_sql()},
il AS (SELECT DISTINCT * FROM invoice_lines)
SELECT i.internal_invoice_ref AS invoice_bk, i.invoice_number AS vendor_invoice_number,
       l.line_number AS invoice_line_number, o.po_number AS po_bk,
       {_date_key_sql('i.invoice_date')} AS invoice_date_sk,
       {_date_key_sql('i.received_date')} AS received_date_sk,
       {_date_key_sql('i.due_date')} AS due_date_sk,
       vk.vendor_sk, ik.product_sk, i.invoice_status, i.match_status,
       i.match_status = 'Matched' AS is_match_passed, i.invoice_status = 'Disputed' AS is_disputed,
       i.invoice_status = 'Paid' AS is_paid,
       l.quantity_billed, l.invoiced_unit_price, p.agreed_unit_price AS po_unit_price,
       CAST(round(l.quantity_billed * l.invoiced_unit_price, 2) AS DECIMAL(18,2)) AS invoice_line_total,
       CAST(round(l.quantity_billed * p.agreed_unit_price, 2) AS DECIMAL(18,2)) AS po_line_amount,
       CAST(round((l.invoiced_unit_price - p.agreed_unit_price) * l.quantity_billed, 2) AS DECIMAL(18,2))
         AS price_variance,
       CASE WHEN p.agreed_unit_price <> 0 THEN CAST({_div_round_sql(
           '(l.invoiced_unit_price - p.agreed_unit_price) * 10000000000',
           'p.agreed_unit_price * 10000')} / 10000.0 AS DECIMAL(8,4)) END AS price_variance_pct,
       i.due_date - i.invoice_date AS days_until_due,
       i.received_date - i.invoice_date AS days_invoice_to_receive
FROM il l
JOIN invoices i ON i.invoice_id = l.invoice_id
JOIN purchase_order_lines p ON p.po_line_id = l.po_line_id
JOIN purchase_orders o ON o.po_id = p.po_id
JOIN vk ON vk.vendor_id = i.vendor_id
JOIN ik ON ik.item_id = l.item_id
"""

FACT_PURCHASE_ORDER_SQL = f"""
WITH {_lookups_sql()}
SELECT o.po_number AS po_bk, l.line_number AS po_line_number, r.requisition_number AS requisition_bk,
       {_date_key_sql('o.po_date')} AS po_date_sk,
       {_date_key_sql('o.expected_delivery')} AS expected_delivery_sk,
       vk.vendor_sk, ik.product_sk, b.employee_sk AS buyer_employee_sk,
       coalesce(a.employee_sk, -1) AS approver_employee_sk, o.po_status,
       l.quantity AS quantity_ordered, l.agreed_unit_price,
       CAST(round(l.quantity * l.agreed_unit_price, 2) AS DECIMAL(18,2)) AS po_line_total,
       rl.estimated_unit_price,
       CAST(round((rl.estimated_unit_price - l.agreed_unit_price) * l.quantity, 2) AS DECIMAL(18,2))
         AS price_savings_vs_estimate,
       CAST(o.po_date - r.requisition_date AS INTEGER) AS approval_duration_days
FROM purchase_order_lines l
JOIN purchase_orders o ON o.po_id = l.po_id
JOIN vk ON vk.vendor_id = o.vendor_id
JOIN ik ON ik.item_id = l.item_id
JOIN ek b ON b.employee_id = o.ordered_by_id
LEFT JOIN ek a ON a.employee_id = o.approved_by_id
LEFT JOIN requisitions r ON r.requisition_id = o.requisition_id
LEFT JOIN requisition_lines rl ON rl.requisition_line_id = l.requisition_line_id
"""

FACT_REQUISITION_SQL = f"""
WITH {_lookups_sql()}
SELECT r.requisition_number AS requisition_bk, l.requisition_line_id AS requisition_line_bk,
       {_date_key_sql('r.requisition_date')} AS requisition_date_sk,
       {_date_key_sql('r.required_by_date')} AS required_by_date_sk,
       q.employee_sk AS requestor_employee_sk, coalesce(a.employee_sk, -1) AS approver_employee_sk,
       ik.product_sk, coalesce(vk.vendor_sk, -1) AS suggested_vendor_sk, r.requisition_status,
       r.requisition_status IN ('Approved', 'Converted') AS is_approved,
       r.requisition_status = 'Rejected' AS is_rejected,
       r.requisition_status = 'Converted' AS is_converted_to_po,
       l.quantity AS quantity_requested, l.estimated_unit_price,
       CAST(round(l.quantity * l.estimated_unit_price, 2) AS DECIMAL(18,2)) AS estimated_line_total,
       CASE WHEN r.requisition_status IN ('Approved', 'Rejected', 'Converted')
            THEN CAST(CAST(r.updated_at AS DATE) - r.requisition_date AS INTEGER) END
         AS approval_duration_days
FROM requisition_lines l
JOIN requisitions r ON r.requisition_id = l.requisition_id
JOIN ek q ON q.employee_id = r.requested_by_id
JOIN ik ON ik.item_id = l.item_id
LEFT JOIN ek a ON a.employee_id = r.approved_by_id
LEFT JOIN vk ON vk.vendor_id = l.suggested_vendor_id
"""

FACT_INVENTORY_RECEIPT_SQL = f"""
WITH {_lookups_sql()},
posted AS (
  SELECT l.gr_line_id, l.po_line_id, l.quantity_received, g.gr_id, g.gr_number, g.received_by_id,
         g.receipt_date, g.gr_status,
         sum(l.quantity_received) OVER (PARTITION BY l.po_line_id ORDER BY g.receipt_date, g.gr_id,
                                        l.gr_line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative
  FROM (SELECT DISTINCT * FROM goods_receipt_lines) l
  JOIN goods_receipts g ON g.gr_id = l.gr_id WHERE g.gr_status = 'Posted'),
loc AS (SELECT location_bk, max(location_sk) AS location_sk FROM warehouse_locations
        WHERE is_current GROUP BY location_bk),
j AS (
  SELECT x.*, p.quantity AS quantity_ordered, o.po_number, o.po_date, o.expected_delivery,
         vk.vendor_sk, ik.product_sk, e.employee_sk AS received_by_employee_sk,
         CASE WHEN ik.item_category = 'Office' THEN 'WH-SUPP-03'
              WHEN ik.item_category = 'Hardware' AND contains(ik.item_code, 'SWITCH') THEN 'WH-NET-04'
              WHEN ik.item_category = 'Hardware' THEN 'WH-IT-02' ELSE 'WH-CORP-01' END AS location_bk,
         CASE WHEN p.quantity <> 0 THEN {_div_round_sql('x.cumulative * 1000 * 10000',
                                                        'p.quantity * 1000')} END AS pct_x100
  FROM posted x
  JOIN purchase_order_lines p ON p.po_line_id = x.po_line_id
  JOIN purchase_orders o ON o.po_id = p.po_id
  JOIN vk ON vk.vendor_id = o.vendor_id
  JOIN ik ON ik.item_id = p.item_id
  JOIN ek e ON e.employee_id = x.received_by_id)
SELECT j.gr_line_id, j.gr_number AS gr_bk, j.po_number AS po_bk,
       {_date_key_sql('j.receipt_date')} AS receipt_date_sk,
       {_date_key_sql('j.expected_delivery')} AS expected_delivery_sk,
       j.vendor_sk, j.product_sk, CAST(coalesce(loc.location_sk, -1) AS INTEGER) AS location_sk,
       j.received_by_employee_sk, j.gr_status, j.quantity_ordered,
       j.quantity_received AS quantity_this_receipt,
       CAST(j.cumulative AS DECIMAL(10,3)) AS cumulative_qty_received,
       CAST(j.quantity_ordered - j.cumulative AS DECIMAL(10,3)) AS quantity_outstanding,
       CASE WHEN abs(j.pct_x100) < 100000 THEN CAST(j.pct_x100 / 100.0 AS DECIMAL(5,2)) END
         AS receipt_completeness_pct,
       CAST(j.receipt_date - j.po_date AS INTEGER) AS lead_time_days,
       CAST(j.receipt_date - j.expected_delivery AS INTEGER) AS delivery_variance_days
FROM j LEFT JOIN loc USING (location_bk)
"""
