"""The generic table transforms applied to the procurement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.operators import reshape
from procurelake.sources.readers import Sources


def select_star(s: Sources, except_columns=("NOTES", "Shipping_Address"),
                prefix: str = "src_") -> DataFrame:
    """Purchase orders without the free-text columns, renamed with a prefix."""
    return reshape.select_star(s.raw("purchase_orders"), except_columns, prefix=prefix)


def blank_to_null(s: Sources) -> DataFrame:
    """The vendor master with empty strings turned into NULL."""
    return reshape.blank_to_null(s.raw("vendor_master"))


# Receipt status values counted per month, by column name, in column order.
RECEIPT_STATUSES = {"posted": "Posted", "reversed": "Reversed", "draft": "Draft"}


def pivot_receipt_status(s: Sources, values=RECEIPT_STATUSES) -> DataFrame:
    """Goods receipts per receipt month, one count column per status value."""
    gr = s.raw("goods_receipts").withColumn("receipt_month", F.date_format("receipt_date", "yyyy-MM"))
    out = reshape.pivot(gr, ["receipt_month"], "gr_status", values)
    return out.select("receipt_month", *[F.col(name).cast("long").alias(name) for name in values])


def unpivot_po_dates(s: Sources) -> DataFrame:
    """Order date, expected delivery and status of each order as field/value rows."""
    po = s.raw("purchase_orders").select("po_id", "po_date", "expected_delivery", "po_status")
    return reshape.unpivot(po, ["po_id"], field_name="field_name", value_name="value")


def union_relations(s: Sources) -> DataFrame:
    """Requisition lines and PO lines over the superset of their columns."""
    return reshape.union_relations([
        ("requisition_lines", s.raw("requisition_lines")),
        ("purchase_order_lines", s.raw("purchase_order_lines")),
    ])


def union_by_pattern(s: Sources, pattern: str = "%RECEIPT%") -> DataFrame:
    """All tables of the folder whose name matches ``pattern``, unioned by column name."""
    names = reshape.names_like(s.names(), pattern)
    return reshape.union_by_pattern({n: s.raw(n) for n in names}, pattern)


# ---------------------------------------------------------------------------
# The same results in plain SQL over the source tables (used by the tests).
# ---------------------------------------------------------------------------
SELECT_STAR_SQL = """
SELECT po_id AS src_po_id, po_number AS src_po_number, requisition_id AS src_requisition_id,
       vendor_id AS src_vendor_id, ordered_by_id AS src_ordered_by_id,
       approved_by_id AS src_approved_by_id, cost_center_id AS src_cost_center_id,
       po_date AS src_po_date, expected_delivery AS src_expected_delivery,
       po_status AS src_po_status, payment_terms AS src_payment_terms,
       total_amount AS src_total_amount, created_at AS src_created_at, updated_at AS src_updated_at
FROM purchase_orders
"""

BLANK_TO_NULL_SQL = """
SELECT vendor_id, nullif(vendor_code, '') AS vendor_code, nullif(vendor_name, '') AS vendor_name,
       nullif(contact_name, '') AS contact_name, nullif(email, '') AS email,
       nullif(phone, '') AS phone, nullif(address, '') AS address, nullif(city, '') AS city,
       nullif(country, '') AS country, nullif(tax_id, '') AS tax_id,
       nullif(payment_terms, '') AS payment_terms, nullif(vendor_status, '') AS vendor_status,
       nullif(website, '') AS website, latitude, longitude, created_at, extract_date
FROM vendor_master
"""

PIVOT_RECEIPT_STATUS_SQL = """
SELECT strftime(receipt_date, '%Y-%m') AS receipt_month,
       sum(CASE WHEN gr_status = 'Posted' THEN 1 ELSE 0 END) AS posted,
       sum(CASE WHEN gr_status = 'Reversed' THEN 1 ELSE 0 END) AS reversed,
       sum(CASE WHEN gr_status = 'Draft' THEN 1 ELSE 0 END) AS draft
FROM goods_receipts GROUP BY 1
"""

UNPIVOT_PO_DATES_SQL = """
SELECT po_id, 'po_date' AS field_name, CAST(po_date AS VARCHAR) AS value FROM purchase_orders
UNION ALL
SELECT po_id, 'expected_delivery', CAST(expected_delivery AS VARCHAR) FROM purchase_orders
UNION ALL
SELECT po_id, 'po_status', po_status FROM purchase_orders
"""

UNION_RELATIONS_SQL = """
SELECT 'requisition_lines' AS source_relation, requisition_line_id, requisition_id, line_number,
       item_id, quantity, estimated_unit_price, suggested_vendor_id, notes,
       NULL::BIGINT AS po_line_id, NULL::BIGINT AS po_id, NULL::DECIMAL(18,4) AS agreed_unit_price,
       NULL::DECIMAL(10,3) AS quantity_received, NULL::DECIMAL(10,3) AS quantity_invoiced,
       NULL::VARCHAR AS line_status
FROM requisition_lines
UNION ALL
SELECT 'purchase_order_lines', requisition_line_id, NULL, line_number, item_id, quantity, NULL, NULL,
       notes,
       po_line_id, po_id, agreed_unit_price, quantity_received, quantity_invoiced, line_status
FROM purchase_order_lines
"""

UNION_BY_PATTERN_SQL = """
SELECT 'goods_receipt_lines' AS source_relation, gr_line_id, gr_id, po_line_id, quantity_received,
       notes, NULL::VARCHAR AS gr_number, NULL::BIGINT AS po_id, NULL::BIGINT AS received_by_id,
       NULL::DATE AS receipt_date, NULL::VARCHAR AS gr_status, NULL::VARCHAR AS delivery_note,
       NULL::TIMESTAMP AS created_at
FROM goods_receipt_lines
UNION ALL
SELECT 'goods_receipts', NULL, gr_id, NULL, NULL, notes, gr_number, po_id, received_by_id,
       receipt_date, gr_status, delivery_note, created_at
FROM goods_receipts
"""
