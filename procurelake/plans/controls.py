"""Financial controls over orders, receipts, invoices and payments.

Accruals, reconciliation, balances, cycle times, duty conflicts, spend classes
and spend along the reporting line.  Measures are combined per document or per
month before any window runs, so a vendor with a large share of all lines
never puts more than its calendar into one group.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelake.operators.graph import connected_components
from procurelake.operators.keys import assign_dense_keys, beside
from procurelake.operators.reshape import deduplicate
from procurelake.plans.dimensions import DIM_VENDOR_SQL
from procurelake.session import ensure_checkpoint_dir
from procurelake.sources.readers import Sources

POSTED = "Posted"
CLEARED = "Cleared"
FIRST_MONTH_END = _dt.date(2024, 1, 31)
LAST_MONTH_END = _dt.date(2026, 12, 31)
TOTAL = "decimal(28,2)"


def _line_value():
    return F.round(F.col("quantity") * F.col("agreed_unit_price"), 2)


def _cleared_payments(s: Sources) -> DataFrame:
    return s.clean("payments").where(F.col("payment_status") == CLEARED)


def _posted_receipts(s: Sources) -> DataFrame:
    """Posted receipts by the PO lines that they list (one row per receipt line)."""
    headers = s.clean("goods_receipts").where(F.col("gr_status") == POSTED)
    return (s.clean("goods_receipt_lines").select("gr_id", "po_line_id", "quantity_received")
            .join(headers.select("gr_id", "receipt_date", "received_by_id"), "gr_id"))


def goods_received_not_invoiced(s: Sources, first: _dt.date = FIRST_MONTH_END,
                                last: _dt.date = LAST_MONTH_END) -> DataFrame:
    """Value of goods received but not yet billed, per vendor and month end.

    A PO line's balance only changes in months with a receipt or an invoice.
    Those changes are added up per vendor and month and carried forward, so a
    line that stays open for years still costs only its own documents.
    Movements before ``first`` count into it.
    """
    received = _posted_receipts(s).select(
        "po_line_id", F.col("receipt_date").alias("day"), F.col("quantity_received").alias("quantity"))
    billed = (s.clean("invoice_lines").join(s.clean("invoices").select("invoice_id", "invoice_date"), "invoice_id")
              .select("po_line_id", F.col("invoice_date").alias("day"),
                      (-F.col("quantity_billed")).alias("quantity")))
    moves = (received.unionByName(billed).where(F.col("day") <= F.lit(last))
             .groupBy("po_line_id", F.greatest(F.last_day("day"), F.lit(first)).alias("month_end"))
             .agg(F.sum("quantity").alias("quantity")))
    by_month = Window.partitionBy("po_line_id").orderBy("month_end")
    balance = F.sum("quantity").over(by_month).cast("decimal(18,3)")
    lines = s.clean("purchase_order_lines").select("po_line_id", "po_id", "agreed_unit_price")
    accruals = (moves.withColumn("balance", balance).join(lines, "po_line_id")
                .withColumn("is_open", (F.col("balance") > 0).cast("long"))
                .withColumn("accrual", F.when(
                    F.col("balance") > 0, F.round(F.col("balance") * F.col("agreed_unit_price"), 2))
                    .otherwise(0).cast(TOTAL)))
    changes = accruals.select(
        "po_id", "month_end",
        (F.col("is_open") - F.coalesce(F.lag("is_open").over(by_month), F.lit(0))).alias("opened"),
        (F.col("accrual") - F.coalesce(F.lag("accrual").over(by_month), F.lit(0))).alias("change"))
    monthly = (changes.join(s.clean("purchase_orders").select("po_id", "vendor_id"), "po_id")
               .groupBy("vendor_id", "month_end")
               .agg(F.sum("opened").alias("opened"), F.sum("change").alias("change")))
    of_vendor = Window.partitionBy("vendor_id").orderBy("month_end")
    until = F.coalesce(F.add_months(F.trunc(F.lead("month_end").over(of_vendor), "month"), -1),
                       F.trunc(F.lit(last), "month"))
    return (monthly.select(
                "vendor_id", F.trunc("month_end", "month").alias("since"), until.alias("until"),
                F.sum("opened").over(of_vendor).alias("open_lines"),
                F.sum("change").over(of_vendor).cast(TOTAL).alias("accrued_value"))
            .where(F.col("open_lines") > 0)
            .select("vendor_id",
                    F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("month"),
                    "open_lines", "accrued_value")
            .select("vendor_id", F.last_day("month").alias("month_end"), "open_lines", "accrued_value"))


def invoice_payment_reconciliation(s: Sources) -> DataFrame:
    """Every invoice against its cleared payments, and the payments without an invoice.

    Payments that name no invoice skip the joins, so however many there are
    they never meet in one task.
    """
    cleared = _cleared_payments(s)
    linked = cleared.where(F.col("invoice_id").isNotNull())
    paid = linked.groupBy("invoice_id").agg(F.sum("amount").alias("paid"),
                                            F.count(F.lit(1)).alias("payment_count"))
    invoices = s.clean("invoices")
    claimed = F.col("total_amount_claimed")
    flagged = F.col("invoice_status") == "Paid"
    checked = (invoices.join(paid, "invoice_id", "left")
               .withColumn("paid", F.coalesce("paid", F.lit(0)).cast(TOTAL))
               .withColumn("difference", (F.col("paid") - claimed).cast(TOTAL)))
    result = (F.when(claimed.isNull(), "amount_unknown").when(F.col("difference") > 0, "overpaid")
              .when(F.col("difference") == 0, "settled").when(flagged, "short_paid").otherwise("open"))
    of_invoices = checked.select(
        F.lit("invoice").alias("source"), F.col("invoice_id").alias("source_id"), "vendor_id",
        claimed.alias("claimed"), "paid", "difference",
        F.coalesce("payment_count", F.lit(0)).cast("long").alias("payment_count"),
        flagged.alias("flagged_paid"), result.alias("result"))
    unmatched = (cleared.where(F.col("invoice_id").isNull())
                 .unionByName(linked.join(invoices.select("invoice_id"), "invoice_id", "left_anti")))
    return of_invoices.unionByName(unmatched.select(
        F.lit("payment").alias("source"), F.col("payment_id").alias("source_id"), "vendor_id",
        F.lit(None).cast("decimal(18,2)").alias("claimed"), F.col("amount").cast(TOTAL).alias("paid"),
        F.lit(None).cast(TOTAL).alias("difference"), F.lit(1).cast("long").alias("payment_count"),
        F.lit(None).cast("boolean").alias("flagged_paid"), F.lit("unmatched").alias("result")))


def payables_rollforward(s: Sources) -> DataFrame:
    """Opening balance, invoices, payments and closing balance per vendor and active month."""
    invoiced = s.clean("invoices").select(
        "vendor_id", F.date_format("invoice_date", "yyyy-MM").alias("month"),
        F.coalesce("total_amount_claimed", F.lit(0)).cast("decimal(18,2)").alias("invoiced"),
        F.lit(0).cast("decimal(18,2)").alias("paid"))
    paid = _cleared_payments(s).select(
        "vendor_id", F.date_format("payment_date", "yyyy-MM").alias("month"),
        F.lit(0).cast("decimal(18,2)").alias("invoiced"), F.col("amount").alias("paid"))
    months = invoiced.unionByName(paid).groupBy("vendor_id", "month").agg(
        F.sum("invoiced").cast(TOTAL).alias("invoiced"), F.sum("paid").cast(TOTAL).alias("paid"))
    so_far = Window.partitionBy("vendor_id").orderBy("month")
    closing = F.sum(F.col("invoiced") - F.col("paid")).over(so_far)
    return months.withColumn("closing", closing.cast(TOTAL)).select(
        "vendor_id", "month",
        (F.col("closing") - F.col("invoiced") + F.col("paid")).cast(TOTAL).alias("opening"),
        "invoiced", "paid", "closing")


def po_to_payment_cycle_time(s: Sources) -> DataFrame:
    """Median and 90th-percentile days of each purchase-to-pay stage per vendor.

    Orders are counted per number of days first; the percentiles are read from
    those counts, exactly and without sorting a vendor's orders in one task.
    """
    order_of_line = s.clean("purchase_order_lines").select("po_line_id", "po_id")
    received = (_posted_receipts(s).join(order_of_line, "po_line_id")
                .groupBy("po_id").agg(F.min("receipt_date").alias("received")))
    first_paid = _cleared_payments(s).groupBy("invoice_id").agg(F.min("payment_date").alias("paid"))
    invoices = s.clean("invoices").select("invoice_id", "invoice_date").join(first_paid, "invoice_id", "left")
    billed = (s.clean("invoice_lines").select("invoice_id", "po_line_id")
              .join(invoices, "invoice_id").join(order_of_line, "po_line_id")
              .groupBy("po_id").agg(F.min("invoice_date").alias("invoiced"), F.min("paid").alias("paid")))
    orders = (s.clean("purchase_orders").select("po_id", "vendor_id", F.col("po_date").alias("ordered"))
              .join(received, "po_id", "left").join(billed, "po_id", "left"))
    stages = [("order_to_receipt", "ordered", "received"), ("receipt_to_invoice", "received", "invoiced"),
              ("invoice_to_payment", "invoiced", "paid"), ("order_to_payment", "ordered", "paid")]
    days = (orders.select("vendor_id", F.explode(F.array(*[
                F.struct(F.lit(stage).alias("stage"), F.datediff(end, start).alias("days"))
                for stage, start, end in stages])).alias("s"))
            .select("vendor_id", "s.*").where(F.col("days").isNotNull())
            .groupBy("vendor_id", "stage", "days").agg(F.count(F.lit(1)).alias("n")))
    group = Window.partitionBy("vendor_id", "stage")
    ranked = (days.withColumn("reached", F.sum("n").over(group.orderBy("days")))
              .withColumn("orders", F.sum("n").over(group)))
    return ranked.groupBy("vendor_id", "stage").agg(
        F.max("orders").alias("orders"),
        F.min(F.when(F.col("reached") * 2 >= F.col("orders"), F.col("days"))).alias("p50_days"),
        F.min(F.when(F.col("reached") * 10 >= F.col("orders") * 9, F.col("days"))).alias("p90_days"))


def duty_conflicts(s: Sources) -> DataFrame:
    """Employees who hold two or more of the request, approve, order and receive roles on one order."""
    def role(df: DataFrame, name: str, column: str) -> DataFrame:
        return df.select("po_id", F.col(column).alias("employee_id"), F.lit(name).alias("role"))

    orders = s.clean("purchase_orders").select("po_id", "requisition_id", "ordered_by_id", "approved_by_id")
    requests = (orders.where(F.col("requisition_id").isNotNull()).select("po_id", "requisition_id")
                .join(s.clean("requisitions").select("requisition_id", "requested_by_id", "approved_by_id"),
                      "requisition_id"))
    lines = s.clean("purchase_order_lines")
    receipts = (_posted_receipts(s).select("po_line_id", "received_by_id")
                .join(lines.select("po_line_id", "po_id"), "po_line_id")
                .join(orders.select("po_id"), "po_id", "left_semi"))
    held = (role(requests, "request", "requested_by_id")
            .unionByName(role(requests, "approve", "approved_by_id"))
            .unionByName(role(orders, "approve", "approved_by_id"))
            .unionByName(role(orders, "order", "ordered_by_id"))
            .unionByName(role(receipts, "receive", "received_by_id")))
    conflicts = (held.where(F.col("employee_id").isNotNull())
                 .groupBy("po_id", "employee_id").agg(F.array_sort(F.collect_set("role")).alias("roles"))
                 .where(F.size("roles") > 1))
    values = lines.groupBy("po_id").agg(F.sum(_line_value()).alias("order_value"))
    return conflicts.join(values, "po_id", "left").select(
        "po_id", "employee_id", F.array_join("roles", "+").alias("roles"),
        F.coalesce("order_value", F.lit(0)).cast(TOTAL).alias("order_value"))


def item_abc_classes(s: Sources, block: int = 100_000) -> DataFrame:
    """Items ranked by committed spend and classed A, B or C by the spend ranked before them.

    The running total is taken within blocks of ``block`` ranks and over the
    blocks' sums, so no task sorts or sums all items.
    """
    spend = (s.clean("purchase_order_lines").where(F.col("item_id").isNotNull())
             .groupBy("item_id").agg(F.sum(_line_value()).cast(TOTAL).alias("spend")))
    ranked = assign_dense_keys(spend, "spend_rank", [F.desc("spend"), F.col("item_id")], start=1)
    ranked = ranked.withColumn("_block", F.floor((F.col("spend_rank") - 1) / block))
    all_blocks = Window.partitionBy(F.lit(0))
    blocks = (ranked.groupBy("_block").agg(F.sum("spend").alias("_sum"))
              .select("_block",
                      (F.sum("_sum").over(all_blocks.orderBy("_block")) - F.col("_sum")).alias("_before"),
                      F.sum("_sum").over(all_blocks).alias("_total")))
    within = Window.partitionBy("_block").orderBy("spend_rank")
    cumulative = (F.col("_before") + F.sum("spend").over(within)).cast("decimal(38,2)")
    before, total = F.col("cumulative_spend") - F.col("spend"), F.col("_total")
    return (ranked.join(blocks, "_block").withColumn("cumulative_spend", cumulative)
            .select("item_id", "spend", F.col("spend_rank").cast("long").alias("spend_rank"), "cumulative_spend",
                    F.when(before * 100 < total * 80, "A").when(before * 100 < total * 95, "B")
                    .otherwise("C").alias("abc_class")))


def _loop_members(links: DataFrame) -> DataFrame:
    """Nodes (``node``) that reach themselves by following ``links`` (node, up).

    Every round doubles the steps taken.  The nodes still reached become fewer
    until only those on loops are left, which map onto themselves.
    """
    reached = links.select("up").distinct().count()
    while True:
        ahead = links.select(F.col("node").alias("up"), F.col("up").alias("_next"))
        links = links.join(ahead, "up").select("node", F.col("_next").alias("up")).checkpoint()
        now = links.select("up").distinct().count()
        if now in (0, reached):
            return links.select(F.col("up").alias("node")).distinct()
        reached = now


def reporting_line_spend(s: Sources) -> DataFrame:
    """Own committed spend per employee, and that of everyone below in the hierarchy.

    Loops of managers count as one node.  Totals then climb the hierarchy in
    steps of 1, 2, 4, ... levels, so the rounds grow with the logarithm of the
    depth and no list of a manager's reports is ever built.
    """
    ensure_checkpoint_dir(s.spark)
    people = deduplicate(s.clean("employees"), ["employee_id"], [F.desc("extract_date")])
    people = people.select(F.col("employee_id").alias("node"), F.col("manager_id").alias("up"))
    spend = (s.clean("purchase_order_lines").join(
                s.clean("purchase_orders").select("po_id", F.col("ordered_by_id").alias("node")), "po_id")
             .groupBy("node").agg(F.sum(_line_value()).alias("own_spend")))
    people = (people.join(spend, "node", "left")
              .withColumn("own_spend", F.coalesce("own_spend", F.lit(0)).cast(TOTAL)).checkpoint())
    links = people.where(F.col("up").isNotNull()).join(people.select(F.col("node").alias("up")), "up", "left_semi")
    links = links.select("node", "up")

    loops = _loop_members(links)
    in_loop = links.join(loops, "node", "left_semi")
    loop_of = connected_components(in_loop.select(F.col("node").alias("src"), F.col("up").alias("dst")))
    team = people.join(loop_of, "node", "left").select(
        "node", "own_spend", F.coalesce("component", "node").alias("team")).checkpoint()

    team_of = team.select("node", "team")
    ups = (links.join(team_of, "node").withColumnRenamed("team", "_team")
           .join(team_of.select(F.col("node").alias("up"), F.col("team").alias("_up")), "up")
           .where(F.col("_team") != F.col("_up")).select(F.col("_team").alias("team"), F.col("_up").alias("up")))
    state = (team.groupBy("team").agg(F.count(F.lit(1)).alias("size"),
                                      F.sum("own_spend").cast("decimal(38,2)").alias("spend"))
             .join(ups, "team", "left").checkpoint())
    while not state.where(F.col("up").isNotNull()).isEmpty():
        below = (state.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("team"))
                 .agg(F.sum("size").alias("_size"), F.sum("spend").alias("_spend")))
        climbed = (state.where(F.col("up").isNotNull()).select("team", "up")
                   .join(state.select(F.col("team").alias("up"), F.col("up").alias("_next")), "up")
                   .select("team", F.col("_next").alias("up")))
        state = (state.drop("up").join(below, "team", "left").join(climbed, "team", "left")
                 .select("team", (F.col("size") + F.coalesce("_size", F.lit(0))).alias("size"),
                         (F.col("spend") + F.coalesce("_spend", F.lit(0))).cast("decimal(38,2)").alias("spend"),
                         "up").checkpoint())
    return team.join(state, "team").select(
        F.col("node").alias("employee_id"), F.col("size").alias("team_size"), "own_spend",
        F.col("spend").alias("team_spend"))


def vendor_version_at_order(s: Sources, dim_vendor: DataFrame) -> DataFrame:
    """For every order, the vendor version valid on the order date, next to today's."""
    codes = (deduplicate(s.clean("vendor_master"), ["vendor_id"], [F.desc("extract_date")])
             .select("vendor_id", F.col("vendor_code").alias("vendor_bk")))
    orders = s.clean("purchase_orders").select("po_id", "vendor_id", "po_date").join(codes, "vendor_id", "left")
    versions = dim_vendor.select(
        "vendor_bk", F.col("vendor_sk").cast("long").alias("_at_order"), "effective_start", "effective_end",
        F.col("payment_terms").alias("payment_terms_at_order"),
        F.col("vendor_status").alias("vendor_status_at_order"))
    current = dim_vendor.where("is_current").select("vendor_bk", F.col("vendor_sk").cast("long").alias("_current"))
    valid = ((orders["vendor_bk"] == versions["vendor_bk"])
             & orders["po_date"].between(versions["effective_start"], versions["effective_end"]))
    return (orders.join(versions, valid, "left").drop(versions["vendor_bk"]).join(current, "vendor_bk", "left")
            .select("po_id", F.coalesce("_at_order", F.lit(-1)).cast("long").alias("vendor_sk_at_order"),
                    F.coalesce("_current", F.lit(-1)).cast("long").alias("vendor_sk_current"),
                    "payment_terms_at_order", "vendor_status_at_order",
                    (F.col("_at_order") != F.col("_current")).alias("changed_since")))


# ---------------------------------------------------------------------------
# The same results stated in SQL
# ---------------------------------------------------------------------------
GOODS_RECEIVED_NOT_INVOICED_SQL = """
WITH m AS (SELECT last_day(CAST(d AS DATE)) AS month_end
           FROM generate_series(DATE '2024-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(d)),
moves AS (
  SELECT l.po_line_id, g.receipt_date AS day, l.quantity_received AS q
  FROM (SELECT DISTINCT * FROM goods_receipt_lines) l JOIN goods_receipts g USING (gr_id)
  WHERE g.gr_status = 'Posted'
  UNION ALL
  SELECT l.po_line_id, i.invoice_date, -l.quantity_billed
  FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN invoices i USING (invoice_id)),
b AS (SELECT po_line_id, month_end, CAST(sum(q) AS DECIMAL(18,3)) AS balance
      FROM moves JOIN m ON day <= month_end GROUP BY ALL HAVING sum(q) > 0)
SELECT o.vendor_id, b.month_end, count(*) AS open_lines,
       CAST(sum(round(b.balance * l.agreed_unit_price, 2)) AS DECIMAL(28,2)) AS accrued_value
FROM b JOIN purchase_order_lines l USING (po_line_id) JOIN purchase_orders o USING (po_id) GROUP BY ALL
"""

INVOICE_PAYMENT_RECONCILIATION_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE payment_status = 'Cleared'),
i AS (SELECT i.invoice_id, any_value(i.vendor_id) AS vendor_id, any_value(i.total_amount_claimed) AS claimed,
             coalesce(sum(p.amount), 0) AS paid, count(p.payment_id) AS payment_count,
             any_value(i.invoice_status) = 'Paid' AS flagged_paid
      FROM invoices i LEFT JOIN p USING (invoice_id) GROUP BY i.invoice_id)
SELECT 'invoice' AS source, invoice_id AS source_id, vendor_id, claimed, paid, paid - claimed AS difference,
       payment_count, flagged_paid,
       CASE WHEN claimed IS NULL THEN 'amount_unknown' WHEN paid > claimed THEN 'overpaid'
            WHEN paid = claimed THEN 'settled' WHEN flagged_paid THEN 'short_paid' ELSE 'open' END AS result
FROM i
UNION ALL
SELECT 'payment', payment_id, vendor_id, NULL, amount, NULL, 1, NULL, 'unmatched' FROM p
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = p.invoice_id)
"""

PAYABLES_ROLLFORWARD_SQL = """
WITH x AS (
  SELECT vendor_id, strftime(invoice_date, '%Y-%m') AS month, coalesce(total_amount_claimed, 0) AS i, 0 AS p
  FROM invoices
  UNION ALL
  SELECT vendor_id, strftime(payment_date, '%Y-%m'), 0, amount
  FROM (SELECT DISTINCT * FROM payments) WHERE payment_status = 'Cleared'),
g AS (SELECT vendor_id, month, sum(i) AS invoiced, sum(p) AS paid FROM x GROUP BY ALL)
SELECT vendor_id, month, coalesce(sum(invoiced - paid) OVER (
         PARTITION BY vendor_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening,
       invoiced, paid, sum(invoiced - paid) OVER (PARTITION BY vendor_id ORDER BY month) AS closing
FROM g
"""

PO_TO_PAYMENT_CYCLE_TIME_SQL = """
WITH r AS (SELECT l.po_id, min(g.receipt_date) AS received
           FROM goods_receipt_lines x JOIN goods_receipts g USING (gr_id)
           JOIN purchase_order_lines l ON l.po_line_id = x.po_line_id
           WHERE g.gr_status = 'Posted' GROUP BY ALL),
i AS (SELECT l.po_id, min(i.invoice_date) AS invoiced, min(p.payment_date) AS paid
      FROM invoice_lines x JOIN invoices i USING (invoice_id)
      JOIN purchase_order_lines l ON l.po_line_id = x.po_line_id
      LEFT JOIN payments p ON p.invoice_id = i.invoice_id AND p.payment_status = 'Cleared' GROUP BY ALL),
o AS (SELECT * FROM purchase_orders LEFT JOIN r USING (po_id) LEFT JOIN i USING (po_id)),
d AS (SELECT vendor_id, 'order_to_receipt' AS stage, received - po_date AS days FROM o
      UNION ALL SELECT vendor_id, 'receipt_to_invoice', invoiced - received FROM o
      UNION ALL SELECT vendor_id, 'invoice_to_payment', paid - invoiced FROM o
      UNION ALL SELECT vendor_id, 'order_to_payment', paid - po_date FROM o),
l AS (SELECT vendor_id, stage, list(days ORDER BY days) AS v FROM d WHERE days IS NOT NULL GROUP BY ALL)
SELECT vendor_id, stage, len(v) AS orders, v[(len(v) + 1) // 2] AS p50_days, v[(9 * len(v) + 9) // 10] AS p90_days
FROM l
"""

DUTY_CONFLICTS_SQL = """
WITH h AS (
  SELECT po_id, ordered_by_id AS e, 'order' AS role FROM purchase_orders
  UNION SELECT po_id, approved_by_id, 'approve' FROM purchase_orders
  UNION SELECT o.po_id, r.approved_by_id, 'approve' FROM purchase_orders o JOIN requisitions r USING (requisition_id)
  UNION SELECT o.po_id, r.requested_by_id, 'request' FROM purchase_orders o JOIN requisitions r USING (requisition_id)
  UNION SELECT o.po_id, g.received_by_id, 'receive'
  FROM purchase_orders o JOIN purchase_order_lines l USING (po_id)
  JOIN goods_receipt_lines x ON x.po_line_id = l.po_line_id JOIN goods_receipts g ON g.gr_id = x.gr_id
  WHERE g.gr_status = 'Posted')
SELECT po_id, e AS employee_id, string_agg(role, '+' ORDER BY role) AS roles,
       coalesce((SELECT sum(round(quantity * agreed_unit_price, 2)) FROM purchase_order_lines l
                 WHERE l.po_id = h.po_id), 0) AS order_value
FROM h WHERE e IS NOT NULL GROUP BY po_id, e HAVING count(*) > 1
"""

ITEM_ABC_CLASSES_SQL = """
WITH s AS (SELECT item_id, sum(round(quantity * agreed_unit_price, 2)) AS spend
           FROM purchase_order_lines GROUP BY item_id),
r AS (SELECT *, row_number() OVER w AS spend_rank, sum(spend) OVER w AS cumulative_spend, sum(spend) OVER () AS total
      FROM s WINDOW w AS (ORDER BY spend DESC, item_id))
SELECT item_id, spend, spend_rank, cumulative_spend,
       CASE WHEN (cumulative_spend - spend) * 100 < total * 80 THEN 'A'
            WHEN (cumulative_spend - spend) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""

REPORTING_LINE_SPEND_SQL = """
WITH RECURSIVE e AS (SELECT employee_id, arg_max(coalesce(manager_id, -1), extract_date) AS manager_id
                     FROM employees GROUP BY employee_id),
team AS (SELECT employee_id AS boss, employee_id FROM e
         UNION SELECT b.manager_id, t.employee_id FROM team t JOIN e b ON b.employee_id = t.boss
         WHERE b.manager_id IN (SELECT employee_id FROM e)),
own AS (SELECT e.employee_id, coalesce(sum(round(l.quantity * l.agreed_unit_price, 2)), 0) AS spend
        FROM e LEFT JOIN purchase_orders o ON o.ordered_by_id = e.employee_id
        LEFT JOIN purchase_order_lines l ON l.po_id = o.po_id GROUP BY ALL)
SELECT t.boss AS employee_id, count(*) AS team_size, any_value(b.spend) AS own_spend, sum(m.spend) AS team_spend
FROM team t JOIN own b ON b.employee_id = t.boss JOIN own m ON m.employee_id = t.employee_id GROUP BY t.boss
"""

VENDOR_VERSION_AT_ORDER_SQL = f"""
WITH dim AS ({DIM_VENDOR_SQL}),
c AS (SELECT vendor_id, arg_max(vendor_code, extract_date) AS code FROM vendor_master GROUP BY vendor_id)
SELECT o.po_id, coalesce(v.vendor_sk, -1) AS vendor_sk_at_order, coalesce(n.vendor_sk, -1) AS vendor_sk_current,
       v.payment_terms AS payment_terms_at_order, v.vendor_status AS vendor_status_at_order,
       v.vendor_sk != n.vendor_sk AS changed_since
FROM purchase_orders o LEFT JOIN c USING (vendor_id)
LEFT JOIN dim v ON v.vendor_bk = c.code AND o.po_date BETWEEN v.effective_start AND v.effective_end
LEFT JOIN dim n ON n.vendor_bk = c.code AND n.is_current
"""


# Where each kind of document keeps its number.
DOCUMENT_NUMBERS = {
    "requisition": ("requisitions", "requisition_number"),
    "purchase_order": ("purchase_orders", "po_number"),
    "goods_receipt": ("goods_receipts", "gr_number"),
    "invoice": ("invoices", "internal_invoice_ref"),
}


def document_number_gaps(s: Sources) -> DataFrame:
    """Unbroken runs of document numbers, numbers used twice, and numbers missing before each run.

    The number is what follows the last dash; documents without one are set
    aside.  Within a run a number grows as its place in the sorted table does,
    so their difference names the run and no task needs to see a whole one.
    """
    texts = reduce(DataFrame.unionByName, (
        s.clean(table).select(F.lit(kind).alias("doc_type"), F.regexp_extract(column, r"-([0-9]{1,18})\z", 1).alias("digits"))
        for kind, (table, column) in DOCUMENT_NUMBERS.items()))
    numbers = (texts.where("digits != ''").groupBy("doc_type", F.col("digits").cast("long").alias("number"))
               .agg(F.count(F.lit(1)).alias("n")))
    placed = assign_dense_keys(numbers, "place", ["doc_type", "number"])
    runs = placed.groupBy("doc_type", (F.col("number") - F.col("place")).alias("run")).agg(
        F.min("number").alias("first_number"), F.max("number").alias("last_number"), F.sum("n").alias("documents"),
        F.sum(F.col("n") - 1).alias("repeated"))
    before = beside(runs.withColumn("end", F.struct("doc_type", "last_number")), "before", "end",
                    ["doc_type", "first_number"])
    return before.select(
        "doc_type", "first_number", "last_number", "documents", "repeated",
        F.when(F.col("before.doc_type") == F.col("doc_type"), F.col("first_number") - F.col("before.last_number") - 1)
        .alias("missing_before"))


DOCUMENT_NUMBER_GAPS_SQL = """
WITH texts AS (
  SELECT 'requisition' AS doc_type, requisition_number AS t FROM requisitions
  UNION ALL SELECT 'purchase_order', po_number FROM purchase_orders
  UNION ALL SELECT 'goods_receipt', gr_number FROM goods_receipts
  UNION ALL SELECT 'invoice', internal_invoice_ref FROM invoices),
numbers AS (
  SELECT doc_type, CAST(regexp_extract(t, '-([0-9]{1,18})$', 1) AS BIGINT) AS number, count(*) AS n
  FROM texts WHERE regexp_matches(t, '-[0-9]{1,18}$') GROUP BY ALL),
starts AS (
  SELECT *, number - lag(number) OVER (PARTITION BY doc_type ORDER BY number) - 1 AS missing FROM numbers),
runs AS (
  SELECT *, count(*) FILTER (WHERE missing IS DISTINCT FROM 0) OVER (PARTITION BY doc_type ORDER BY number) AS run
  FROM starts)
SELECT doc_type, min(number) AS first_number, max(number) AS last_number, CAST(sum(n) AS BIGINT) AS documents,
       CAST(sum(n - 1) AS BIGINT) AS repeated, arg_min(missing, number) FILTER (WHERE missing <> 0) AS missing_before
FROM runs GROUP BY doc_type, run
"""
