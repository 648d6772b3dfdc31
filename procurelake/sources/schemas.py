"""Fixed schemas of the operational source tables.

Every job reads its inputs through these declarations, so a file whose columns or
types drift fails at read time instead of silently changing results.  Each
table also records which columns identify an exact repeat: the extracts
promise that rows equal on those columns are copies of each other, so
de-duplicating on the key alone is the same as de-duplicating on the whole row
while hashing far fewer bytes in the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
SMALLINT = T.ShortType()
STRING = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()
DOUBLE = T.DoubleType()
QTY = T.DecimalType(10, 3)
PRICE = T.DecimalType(18, 4)
AMOUNT = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class SourceTable:
    """A source table: its schema and the columns that identify a row."""

    name: str
    schema: T.StructType
    # Columns on which equal rows are copies.  None: no repeats exist (the
    # first column is unique), so no de-duplication is needed.
    repeat_key: tuple[str, ...] | None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


VENDOR_MASTER = SourceTable(
    "vendor_master",
    _schema(
        ("vendor_id", BIGINT), ("vendor_code", STRING), ("vendor_name", STRING),
        ("contact_name", STRING), ("email", STRING), ("phone", STRING),
        ("address", STRING), ("city", STRING), ("country", STRING),
        ("tax_id", STRING), ("payment_terms", STRING), ("vendor_status", STRING),
        ("website", STRING), ("latitude", DOUBLE), ("longitude", DOUBLE),
        ("created_at", TS), ("extract_date", DATE),
    ),
    ("vendor_id", "extract_date"),
)

ITEM_MASTER = SourceTable(
    "item_master",
    _schema(
        ("item_id", BIGINT), ("item_code", STRING), ("item_name", STRING),
        ("description", STRING), ("unit_of_measure", STRING),
        ("item_category", STRING), ("accounting_type", STRING),
        ("gl_account", STRING), ("is_active", BOOL), ("created_at", TS),
        ("extract_date", DATE),
    ),
    ("item_id", "extract_date"),
)

EMPLOYEES = SourceTable(
    "employees",
    _schema(
        ("employee_id", BIGINT), ("employee_code", STRING), ("full_name", STRING),
        ("email", STRING), ("department", STRING), ("job_title", STRING),
        ("is_active", BOOL), ("manager_id", BIGINT), ("created_at", TS),
        ("extract_date", DATE),
    ),
    ("employee_id", "extract_date"),
)

WAREHOUSE_LOCATIONS = SourceTable(
    "warehouse_locations",
    _schema(
        ("location_sk", INT), ("location_bk", STRING), ("location_name", STRING),
        ("location_type", STRING), ("address_line1", STRING), ("city", STRING),
        ("state_province", STRING), ("country", STRING), ("latitude", DOUBLE),
        ("longitude", DOUBLE), ("effective_start", DATE), ("effective_end", DATE),
        ("is_current", BOOL), ("dw_insert_date", TS),
    ),
    None,
)

REQUISITIONS = SourceTable(
    "requisitions",
    _schema(
        ("requisition_id", BIGINT), ("requisition_number", STRING),
        ("requested_by_id", BIGINT), ("approved_by_id", BIGINT),
        ("cost_center_id", BIGINT), ("requisition_date", DATE),
        ("required_by_date", DATE), ("requisition_status", STRING),
        ("rejection_reason", STRING), ("total_amount", AMOUNT), ("notes", STRING),
        ("created_at", TS), ("updated_at", TS),
    ),
    None,
)

REQUISITION_LINES = SourceTable(
    "requisition_lines",
    _schema(
        ("requisition_line_id", BIGINT), ("requisition_id", BIGINT),
        ("line_number", SMALLINT), ("item_id", BIGINT), ("quantity", QTY),
        ("estimated_unit_price", PRICE), ("suggested_vendor_id", BIGINT),
        ("notes", STRING),
    ),
    None,
)

PURCHASE_ORDERS = SourceTable(
    "purchase_orders",
    _schema(
        ("po_id", BIGINT), ("po_number", STRING), ("requisition_id", BIGINT),
        ("vendor_id", BIGINT), ("ordered_by_id", BIGINT), ("approved_by_id", BIGINT),
        ("cost_center_id", BIGINT), ("po_date", DATE), ("expected_delivery", DATE),
        ("po_status", STRING), ("payment_terms", STRING),
        ("shipping_address", STRING), ("total_amount", AMOUNT), ("notes", STRING),
        ("created_at", TS), ("updated_at", TS),
    ),
    None,
)

PURCHASE_ORDER_LINES = SourceTable(
    "purchase_order_lines",
    _schema(
        ("po_line_id", BIGINT), ("po_id", BIGINT), ("line_number", SMALLINT),
        ("requisition_line_id", BIGINT), ("item_id", BIGINT), ("quantity", QTY),
        ("agreed_unit_price", PRICE), ("quantity_received", QTY),
        ("quantity_invoiced", QTY), ("line_status", STRING), ("notes", STRING),
    ),
    None,
)

GOODS_RECEIPTS = SourceTable(
    "goods_receipts",
    _schema(
        ("gr_id", BIGINT), ("gr_number", STRING), ("po_id", BIGINT),
        ("received_by_id", BIGINT), ("receipt_date", DATE), ("gr_status", STRING),
        ("delivery_note", STRING), ("notes", STRING), ("created_at", TS),
    ),
    None,
)

GOODS_RECEIPT_LINES = SourceTable(
    "goods_receipt_lines",
    _schema(
        ("gr_line_id", BIGINT), ("gr_id", BIGINT), ("po_line_id", BIGINT),
        ("quantity_received", QTY), ("notes", STRING),
    ),
    ("gr_line_id",),
)

INVOICES = SourceTable(
    "invoices",
    _schema(
        ("invoice_id", BIGINT), ("invoice_number", STRING),
        ("internal_invoice_ref", STRING), ("vendor_id", BIGINT), ("po_id", BIGINT),
        ("invoice_date", DATE), ("received_date", DATE), ("due_date", DATE),
        ("invoice_status", STRING), ("match_status", STRING),
        ("total_amount_claimed", AMOUNT), ("notes", STRING), ("created_at", TS),
        ("updated_at", TS),
    ),
    None,
)

INVOICE_LINES = SourceTable(
    "invoice_lines",
    _schema(
        ("invoice_id", BIGINT), ("line_number", SMALLINT), ("po_line_id", BIGINT),
        ("item_id", BIGINT), ("quantity_billed", QTY),
        ("invoiced_unit_price", PRICE),
    ),
    ("invoice_id", "line_number"),
)

PAYMENTS = SourceTable(
    "payments",
    _schema(
        ("payment_id", BIGINT), ("invoice_id", BIGINT), ("vendor_id", BIGINT),
        ("payment_date", DATE), ("amount", AMOUNT), ("payment_status", STRING),
        ("payment_method", STRING), ("payment_reference", STRING), ("created_at", TS),
    ),
    ("payment_id",),
)

# The extract that feeds the warehouse.
EXTRACT_TABLES: dict[str, SourceTable] = {
    t.name: t
    for t in (
        VENDOR_MASTER, ITEM_MASTER, EMPLOYEES, WAREHOUSE_LOCATIONS, REQUISITIONS,
        REQUISITION_LINES, PURCHASE_ORDERS, PURCHASE_ORDER_LINES, GOODS_RECEIPTS,
        GOODS_RECEIPT_LINES, INVOICES, INVOICE_LINES,
    )
}

# Payments come from the bank interface and are read by the payables controls.
SOURCE_TABLES: dict[str, SourceTable] = EXTRACT_TABLES | {PAYMENTS.name: PAYMENTS}
