"""The financial controls on small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from procurelake.plans import controls
from procurelake.sources.readers import Sources
from procurelake.sources.schemas import SOURCE_TABLES


def sources(spark, tmp_path, **tables) -> Sources:
    """Tables from dicts; columns that a row leaves out are NULL."""
    for name, rows in tables.items():
        schema = SOURCE_TABLES[name].schema
        full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return Sources(spark, str(tmp_path))


def test_reporting_lines_with_loops_and_a_deep_chain(spark, tmp_path):
    # 1 -> 2 -> 3 -> 1 is a loop; 4 reports into it and 5 to 4.  6 manages
    # themself.  7's manager is unknown.  20 to 31 report to the one before.
    managers = {1: 2, 2: 3, 3: 1, 4: 1, 5: 4, 6: 6, 7: 99, 20: None} | {i: i - 1 for i in range(21, 32)}
    day = dt.date(2025, 1, 1)
    employees = [{"employee_id": e, "manager_id": m, "extract_date": day} for e, m in managers.items()]
    # An older row with another manager must not count.
    employees.append({"employee_id": 7, "manager_id": 1, "extract_date": dt.date(2024, 1, 1)})
    s = sources(
        spark, tmp_path, employees=employees,
        purchase_orders=[{"po_id": e, "ordered_by_id": e} for e in [*managers, 99]],
        purchase_order_lines=[{"po_line_id": e, "po_id": e, "quantity": Decimal(1),
                               "agreed_unit_price": Decimal(e)} for e in [*managers, 99]])
    got = {r["employee_id"]: (r["team_size"], int(r["team_spend"]))
           for r in controls.reporting_line_spend(s).collect()}
    assert got == ({1: (5, 15), 2: (5, 15), 3: (5, 15), 4: (2, 9), 5: (1, 5), 6: (1, 6), 7: (1, 7)}
                   | {i: (32 - i, sum(range(i, 32))) for i in range(20, 32)})


def test_accrual_stays_open_until_billed(spark, tmp_path):
    line = {"po_id": 1, "agreed_unit_price": Decimal("0.125")}
    s = sources(
        spark, tmp_path, purchase_orders=[{"po_id": 1, "vendor_id": 9}],
        purchase_order_lines=[line | {"po_line_id": 1}, line | {"po_line_id": 2}],
        goods_receipts=[{"gr_id": 1, "gr_status": "Posted", "receipt_date": dt.date(2023, 11, 5)},
                        {"gr_id": 2, "gr_status": "Reversed", "receipt_date": dt.date(2024, 2, 1)}],
        goods_receipt_lines=[{"gr_line_id": 1, "gr_id": 1, "po_line_id": 1, "quantity_received": Decimal(1)},
                             {"gr_line_id": 2, "gr_id": 2, "po_line_id": 1, "quantity_received": Decimal(8)}],
        invoices=[{"invoice_id": 1, "invoice_date": dt.date(2024, 4, 30)}],
        # Line 2 is billed without a receipt; that must not offset line 1.
        invoice_lines=[{"invoice_id": 1, "line_number": 1, "po_line_id": 1, "quantity_billed": Decimal(1)},
                       {"invoice_id": 1, "line_number": 2, "po_line_id": 2, "quantity_billed": Decimal(50)}])
    got = sorted(tuple(r) for r in controls.goods_received_not_invoiced(s).collect())
    assert got == [(9, dt.date(2024, m, d), 1, Decimal("0.13")) for m, d in ((1, 31), (2, 29), (3, 31))]


def test_abc_running_total_across_blocks(spark, tmp_path):
    spend = [50, 30, 10, 6, 4]
    s = sources(spark, tmp_path, purchase_order_lines=[
        {"po_line_id": i, "item_id": i, "quantity": Decimal(1), "agreed_unit_price": Decimal(v)}
        for i, v in enumerate(spend)])
    rows = controls.item_abc_classes(s, block=2).orderBy("spend_rank").collect()
    assert [int(r["cumulative_spend"]) for r in rows] == [50, 80, 90, 96, 100]
    assert "".join(r["abc_class"] for r in rows) == "AABBC"
