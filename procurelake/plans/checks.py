"""Data-quality checks declared on the source tables and the warehouse.

Each function applies one generic check from :mod:`procurelake.operators.quality`
to the table and columns it guards and returns the violations with the
columns a data steward needs to fix them.  The ``*_SQL`` constants state the
same result in plain SQL over the source tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.operators import quality as dq
from procurelake.sources.readers import Sources, latest_extract


def dq_not_null(s: Sources) -> DataFrame:
    """Invoices without a due date."""
    return dq.not_null(s.raw("invoices"), "due_date").select("invoice_id")


NOT_NULL_DUE_DATE_SQL = "SELECT invoice_id FROM invoices WHERE due_date IS NULL"


def dq_unique(s: Sources) -> DataFrame:
    """Vendor codes occurring more than once in the newest vendor extract (every row)."""
    return dq.unique(latest_extract(s.raw("vendor_master")), "vendor_code").select("vendor_code", "n_records")


UNIQUE_LATEST_VENDOR_CODE_SQL = """
SELECT vendor_code, count(*) AS n_records FROM vendor_master
WHERE extract_date = (SELECT max(extract_date) FROM vendor_master) AND vendor_code IS NOT NULL
GROUP BY vendor_code HAVING count(*) > 1
"""


def dq_accepted_values(s: Sources) -> DataFrame:
    """Goods-receipt statuses other than exactly 'Posted' or 'Reversed'."""
    return dq.accepted_values(s.raw("goods_receipts"), "gr_status", ["Posted", "Reversed"])


ACCEPTED_RECEIPT_STATUS_SQL = """
SELECT gr_status AS bad_value, count(*) AS n_records FROM goods_receipts
WHERE gr_status IS NOT NULL AND gr_status NOT IN ('Posted', 'Reversed') GROUP BY gr_status
"""


def dq_relationships(s: Sources) -> DataFrame:
    """PO lines whose item id appears in no item-master extract."""
    return dq.relationships(s.raw("purchase_order_lines"), "item_id",
                            s.raw("item_master"), "item_id").select("po_line_id", "item_id")


PO_LINE_ITEM_RELATIONSHIP_SQL = """
SELECT po_line_id, item_id FROM purchase_order_lines l
WHERE item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM item_master m WHERE m.item_id = l.item_id)
"""


def dq_unique_combination(s: Sources) -> DataFrame:
    """(invoice, line number) pairs held by more than one invoice-line row."""
    return dq.unique_combination(s.raw("invoice_lines"), ["invoice_id", "line_number"])


UNIQUE_INVOICE_LINE_SQL = """
SELECT invoice_id, line_number, count(*) AS n_records FROM invoice_lines
GROUP BY invoice_id, line_number HAVING count(*) > 1
"""


def dq_accepted_range(s: Sources) -> DataFrame:
    """PO lines whose agreed unit price is not above zero."""
    return dq.accepted_range(s.raw("purchase_order_lines"), "agreed_unit_price",
                             min_value=0, inclusive=False).select("po_line_id", "agreed_unit_price")


AGREED_PRICE_RANGE_SQL = """
SELECT po_line_id, agreed_unit_price FROM purchase_order_lines WHERE agreed_unit_price <= 0
"""


def dq_not_accepted_values(s: Sources) -> DataFrame:
    """Forbidden vendor statuses ('Blocked', empty) present in any extract."""
    return dq.not_accepted_values(s.raw("vendor_master"), "vendor_status", ["Blocked", ""])


FORBIDDEN_VENDOR_STATUS_SQL = """
SELECT DISTINCT vendor_status AS bad_value FROM vendor_master WHERE vendor_status IN ('Blocked', '')
"""


def dq_expression_is_true(s: Sources) -> DataFrame:
    """Invoices received before their invoice date."""
    return dq.expression_is_true(s.raw("invoices"), F.col("received_date") >= F.col("invoice_date")
                                 ).select("invoice_id", "invoice_date", "received_date")


RECEIVED_AFTER_INVOICE_SQL = """
SELECT invoice_id, invoice_date, received_date FROM invoices WHERE NOT (received_date >= invoice_date)
"""


def dq_not_empty_string(s: Sources) -> DataFrame:
    """Vendor-master rows whose status is blank after trimming (repeats included)."""
    return dq.not_empty_string(s.raw("vendor_master"), "vendor_status").select(
        "vendor_id", "extract_date")


BLANK_VENDOR_STATUS_SQL = """
SELECT vendor_id, extract_date FROM vendor_master WHERE trim(vendor_status) = ''
"""


def dq_at_least_one(s: Sources) -> DataFrame:
    """Vendors none of whose orders carries an expected delivery date."""
    return dq.at_least_one(s.raw("purchase_orders"), "expected_delivery", ["vendor_id"]
                           ).select("vendor_id", F.col("n_records").alias("po_count"))


VENDOR_EXPECTED_DELIVERY_SQL = """
SELECT vendor_id, count(*) AS po_count FROM purchase_orders
GROUP BY vendor_id HAVING count(expected_delivery) = 0
"""


def dq_not_constant(s: Sources) -> DataFrame:
    """Requisitions whose lines all suggest the same single vendor."""
    return dq.not_constant(s.raw("requisition_lines"), "suggested_vendor_id", ["requisition_id"]
                           ).select("requisition_id", "suggested_vendor_id")


CONSTANT_SUGGESTED_VENDOR_SQL = """
SELECT requisition_id, max(suggested_vendor_id) AS suggested_vendor_id FROM requisition_lines
GROUP BY requisition_id HAVING count(DISTINCT suggested_vendor_id) = 1
"""


def dq_not_null_proportion(s: Sources) -> DataFrame:
    """Vendors with fewer than 95 % of orders carrying an expected delivery date."""
    return dq.not_null_proportion(s.raw("purchase_orders"), "expected_delivery", 0.95, 1.0,
                                  ["vendor_id"]).select(
        "vendor_id", "proportion", F.col("n_records").alias("po_count"))


EXPECTED_DELIVERY_PROPORTION_SQL = """
SELECT vendor_id, count(expected_delivery)::DOUBLE / count(*) AS proportion, count(*) AS po_count
FROM purchase_orders GROUP BY vendor_id
HAVING count(expected_delivery)::DOUBLE / count(*) < 0.95
    OR count(expected_delivery)::DOUBLE / count(*) > 1
"""


def dq_exclusive_ranges(dim_vendor: DataFrame) -> DataFrame:
    """Vendor versions whose validity ranges are improper, overlap or touch."""
    return dq.mutually_exclusive_ranges(
        dim_vendor, "effective_start", "effective_end", ["vendor_bk"], gaps="required",
        zero_length_range_allowed=False).select("vendor_sk", "vendor_bk", "failed_test")


def dq_sequential_values(s: Sources) -> DataFrame:
    """Invoice lines not numbered one after the previous line of the invoice."""
    return dq.sequential_values(s.raw("invoice_lines"), "line_number", 1, ["invoice_id"]).select(
        "invoice_id", "line_number",
        F.col("previous_line_number").cast("smallint").alias("previous_line_number"))


SEQUENTIAL_LINE_NUMBER_SQL = """
SELECT invoice_id, line_number, previous_line_number FROM (
  SELECT invoice_id, line_number,
         lag(line_number) OVER (PARTITION BY invoice_id ORDER BY line_number) AS previous_line_number
  FROM invoice_lines)
WHERE previous_line_number IS NOT NULL AND line_number <> previous_line_number + 1
"""


def dq_equal_rowcount(s: Sources, fact_purchase_order: DataFrame) -> DataFrame:
    """Row counts of PO lines and the PO fact, and their difference."""
    return dq.equal_rowcount(s.raw("purchase_order_lines"), fact_purchase_order)


def dq_fewer_rows_than(s: Sources, fact_inventory_receipt: DataFrame) -> DataFrame:
    """The receipt fact must have strictly fewer rows than the receipt lines."""
    return dq.fewer_rows_than(fact_inventory_receipt, s.raw("goods_receipt_lines"))


def dq_cardinality_equality(s: Sources) -> DataFrame:
    """Order ids whose occurrence count differs between invoices and orders."""
    return dq.cardinality_equality(s.raw("invoices"), "po_id", s.raw("purchase_orders"), "po_id")


CARDINALITY_PO_ID_SQL = """
WITH a AS (SELECT po_id, count(*) AS n_records FROM invoices WHERE po_id IS NOT NULL GROUP BY po_id),
     b AS (SELECT po_id, count(*) AS n_records FROM purchase_orders WHERE po_id IS NOT NULL GROUP BY po_id)
SELECT 'a_minus_b' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""


def dq_equality(merged: DataFrame, full: DataFrame) -> DataFrame:
    """Rows of the merged invoice fact and the full reload that the other lacks."""
    return dq.equality(merged, full, compare_columns=[
        "invoice_bk", "invoice_line_number", "invoice_line_total", "price_variance"])


# Check time of the invoice recency check.
RECENCY_CHECK_TIME = _dt.datetime(2027, 1, 15)


def dq_recency(s: Sources, now: _dt.datetime = RECENCY_CHECK_TIME) -> DataFrame:
    """Vendors whose latest invoice update is more than 30 days before ``now``."""
    return dq.recency(s.raw("invoices"), "updated_at", "day", 30, now, ["vendor_id"]).select(
        "vendor_id", "latest", "threshold")


INVOICE_RECENCY_SQL = """
SELECT vendor_id, max(updated_at) AS latest,
       TIMESTAMP '2027-01-15 00:00:00' - INTERVAL 30 DAY AS threshold
FROM invoices GROUP BY vendor_id
HAVING max(updated_at) < TIMESTAMP '2027-01-15 00:00:00' - INTERVAL 30 DAY
"""

# Vendor extract that non-pending invoices must reference.
RELATIONSHIP_EXTRACT_DATE = _dt.date(2026, 12, 31)


def dq_relationships_where(s: Sources,
                           extract_date: _dt.date = RELATIONSHIP_EXTRACT_DATE) -> DataFrame:
    """Non-pending invoices whose vendor is missing from the given vendor extract."""
    return dq.relationships(
        s.raw("invoices"), "vendor_id", s.raw("vendor_master"), "vendor_id",
        child_where=F.col("invoice_status") != "Pending",
        parent_where=F.col("extract_date") == F.lit(extract_date),
    ).select("invoice_id", "vendor_id")


INVOICE_VENDOR_RELATIONSHIP_SQL = """
SELECT invoice_id, vendor_id FROM invoices i
WHERE invoice_status <> 'Pending' AND vendor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vendor_master v
                  WHERE v.vendor_id = i.vendor_id AND v.extract_date = DATE '2026-12-31')
"""


def _warehouse_sql():
    from procurelake.plans.dimensions import DIM_VENDOR_SQL
    from procurelake.plans.facts import FACT_INVENTORY_RECEIPT_SQL, FACT_PURCHASE_ORDER_SQL
    return DIM_VENDOR_SQL, FACT_PURCHASE_ORDER_SQL, FACT_INVENTORY_RECEIPT_SQL


_DV, _FPO, _FIR = _warehouse_sql()

VENDOR_RANGES_SQL = f"""
WITH dv AS ({_DV}),
w AS (SELECT vendor_sk, vendor_bk, effective_start, effective_end,
             lead(effective_start) OVER (PARTITION BY vendor_bk ORDER BY effective_start, effective_end)
               AS next_start
      FROM dv)
SELECT vendor_sk, vendor_bk, 'lower_below_upper' AS failed_test FROM w
WHERE NOT coalesce(effective_start < effective_end, false)
UNION ALL
SELECT vendor_sk, vendor_bk, 'upper_before_next' FROM w
WHERE next_start IS NOT NULL AND NOT coalesce(effective_end < next_start, false)
"""

PO_LINE_FACT_ROWCOUNT_SQL = f"""
WITH f AS ({_FPO})
SELECT (SELECT count(*) FROM purchase_order_lines) AS count_a, (SELECT count(*) FROM f) AS count_b,
       abs((SELECT count(*) FROM purchase_order_lines) - (SELECT count(*) FROM f)) AS failures
"""

RECEIPT_FACT_FEWER_ROWS_SQL = f"""
WITH f AS ({_FIR}),
c AS (SELECT (SELECT count(*) FROM f) AS count_model,
             (SELECT count(*) FROM goods_receipt_lines) AS count_compare)
SELECT count_model, count_compare,
       CASE WHEN count_model > count_compare THEN count_model - count_compare
            WHEN count_model = count_compare THEN 1 ELSE 0 END AS failures
FROM c
"""
