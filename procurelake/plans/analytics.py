"""Operational analytics over the source tables.

Backlog, over-billing, duplicate detection, aging, spend and volume
rollups, delivery statistics and per-row derived measures.  All of them are
filters, joins and aggregates over whole tables; group-wise work is keyed
so that a hot vendor or item is combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelake.functions.columns import (
    haversine_distance,
    money,
    safe_add,
    safe_divide,
    safe_subtract,
    surrogate_key,
    url_host,
    url_parameter,
    url_path,
)
from procurelake.operators.reshape import deduplicate
from procurelake.plans.calendar import date_spine
from procurelake.sources.readers import Sources

POSTED = "Posted"
# Reporting day of the backlog and aging views.
REPORT_DATE = _dt.date(2026, 12, 31)


def posted_received_by_line(s: Sources, as_of: _dt.date | None = None) -> DataFrame:
    """Posted quantity received per PO line (optionally up to ``as_of``)."""
    gr = s.clean("goods_receipts").where(F.col("gr_status") == POSTED)
    if as_of is not None:
        gr = gr.where(F.col("receipt_date") <= F.lit(as_of))
    lines = s.clean("goods_receipt_lines").select("gr_id", "po_line_id", "quantity_received")
    return (lines.join(gr.select("gr_id"), "gr_id")
            .groupBy("po_line_id").agg(F.sum("quantity_received").alias("received")))


def open_po_backlog(s: Sources, as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """PO lines not fully received by ``as_of`` with outstanding quantity and lateness."""
    received = posted_received_by_line(s, as_of)
    pol = s.clean("purchase_order_lines").where(F.col("line_status") != "Cancelled")
    po = s.clean("purchase_orders").select("po_id", "vendor_id", "po_date", "expected_delivery")
    j = pol.join(po, "po_id").join(received, "po_line_id", "left")
    rec = F.coalesce(F.col("received"), F.lit(0)).cast(T.DecimalType(20, 3))
    qty = F.col("quantity")
    overdue = F.datediff(F.lit(as_of), F.col("expected_delivery"))
    return (j.withColumn("received", rec)
            .where((qty > 0) & (qty > F.col("received")))
            .select("po_line_id", "po_id", "vendor_id", "item_id", "quantity", "received",
                    (qty - F.col("received")).cast(T.DecimalType(20, 3)).alias("outstanding"),
                    "expected_delivery",
                    F.when(F.col("expected_delivery").isNotNull(), F.greatest(overdue, F.lit(0)))
                    .alias("days_overdue"),
                    F.datediff(F.lit(as_of), F.col("po_date")).alias("age_days")))


def invoice_overbilling(s: Sources) -> DataFrame:
    """PO lines billed for more than their posted receipts, with the excess value."""
    inv = s.clean("invoices").select("invoice_id")
    billed = (s.clean("invoice_lines").join(inv, "invoice_id", "left_semi")
              .groupBy("po_line_id").agg(F.sum("quantity_billed").alias("billed"),
                                         F.count_distinct("invoice_id").alias("invoice_count")))
    received = posted_received_by_line(s)
    pol = s.clean("purchase_order_lines").select("po_line_id", "agreed_unit_price")
    j = pol.join(billed, "po_line_id").join(received, "po_line_id", "left")
    rec = F.coalesce(F.col("received"), F.lit(0)).cast(T.DecimalType(20, 3))
    excess = (F.col("billed") - F.col("received")).cast(T.DecimalType(21, 3))
    return (j.withColumn("received", rec).where(F.col("billed") > F.col("received"))
            .select("po_line_id", F.col("billed").cast(T.DecimalType(20, 3)).alias("billed"),
                    "received", excess.alias("excess"),
                    money(excess * F.col("agreed_unit_price")).alias("excess_value"),
                    "invoice_count"))


def _strip_ws(c) -> F.Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def duplicate_invoices(s: Sources) -> DataFrame:
    """Invoices whose vendor and normalised vendor invoice number recur.

    Group sizes and first invoices come from an aggregation (combined
    map-side), joined back by group key; a group holding a large share of all
    invoices is then split by the skew join instead of landing in one window
    task.
    """
    inv = s.clean("invoices").withColumn("normalised_number",
                                         F.lower(_strip_ws(F.col("invoice_number"))))
    g = ["vendor_id", "normalised_number"]
    groups = (inv.groupBy(*g).agg(
        F.count_distinct("invoice_id").alias("group_size"),
        F.min(F.struct("invoice_date", "invoice_id")).alias("_first"))
        .where(F.col("group_size") >= 2))
    return inv.join(groups, g).select(
        "invoice_id", "vendor_id", "normalised_number",
        F.col("group_size").cast("long"), F.col("_first.invoice_id").alias("first_invoice_id"),
        (F.col("invoice_id") == F.col("_first.invoice_id")).alias("is_first"),
        F.col("total_amount_claimed").alias("amount_claimed"))


def normalise_name(c) -> F.Column:
    """Trimmed, inner white-space runs made one space, lower-cased."""
    return F.lower(F.regexp_replace(_strip_ws(c), r"(?U)\s+", " "))


def duplicate_vendor_candidates(s: Sources) -> DataFrame:
    """Vendors of the newest extract sharing a normalised name under different codes."""
    v = s.latest("vendor_master").select(
        "vendor_id", "vendor_code", normalise_name(F.col("vendor_name")).alias("normalised_name"))
    groups = (v.groupBy("normalised_name").agg(F.count_distinct("vendor_code").alias("group_codes"))
              .where(F.col("group_codes") >= 2))
    return v.join(groups, "normalised_name").select(
        "vendor_id", "vendor_code", "normalised_name", F.col("group_codes").cast("long"))


def aging_bucket(days_past_due) -> F.Column:
    d = F.col(days_past_due) if isinstance(days_past_due, str) else days_past_due
    return (F.when(d.isNull(), "no_due_date").when(d <= 0, "not_due").when(d <= 30, "1-30")
            .when(d <= 60, "31-60").when(d <= 90, "61-90").otherwise("90+"))


def payment_aging(s: Sources, as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Unpaid invoices per vendor and days-past-due bucket as of ``as_of``."""
    inv = (s.clean("invoices").where((F.col("invoice_date") <= F.lit(as_of))
                                     & (F.col("invoice_status") != "Paid"))
           .withColumn("bucket", aging_bucket(F.datediff(F.lit(as_of), F.col("due_date")))))
    return inv.groupBy("vendor_id", "bucket").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("total_amount_claimed").cast(T.DecimalType(28, 2)).alias("amount_claimed"))


# Order period of the daily volume view.
ORDER_PERIOD = (_dt.date(2024, 1, 1), _dt.date(2026, 11, 30))


def daily_po_volume(s: Sources, start: _dt.date = ORDER_PERIOD[0],
                    end: _dt.date = ORDER_PERIOD[1]) -> DataFrame:
    """Orders and header value per day of the period, days without orders included."""
    days = date_spine(s.spark, start, end + _dt.timedelta(days=1), "order_day")
    po = (s.raw("purchase_orders").where(F.col("po_date").between(F.lit(start), F.lit(end)))
          .groupBy(F.col("po_date").alias("order_day"))
          .agg(F.count(F.lit(1)).alias("po_count"), F.sum("total_amount").alias("committed")))
    return days.join(po, "order_day", "left").select(
        "order_day", F.coalesce("po_count", F.lit(0)).cast("long").alias("po_count"),
        F.coalesce(F.col("committed"), F.lit(0)).cast(T.DecimalType(28, 2)).alias("committed"))


def _lines_with_orders(s: Sources) -> DataFrame:
    po = s.clean("purchase_orders").select("po_id", "vendor_id", "po_date")
    return s.clean("purchase_order_lines").join(po, "po_id").withColumn(
        "order_month", F.date_format("po_date", "yyyy-MM"))


def monthly_vendor_spend(s: Sources) -> DataFrame:
    """Committed line value per vendor and order month."""
    lines = _lines_with_orders(s)
    return lines.groupBy("vendor_id", "order_month").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(money(F.col("quantity") * F.col("agreed_unit_price"))).cast(T.DecimalType(28, 2))
        .alias("spend"))


def approx_distinct_items(s: Sources, log2_registers: int = 14) -> DataFrame:
    """Lines and an estimate of distinct items per vendor and order month.

    HyperLogLog sketches merge map-side, so a vendor holding a large share of
    all lines costs one sketch of bounded size per partition instead of a
    shuffle of its item ids.  Small sketches hold their items one by one, so
    small groups are counted almost exactly.
    """
    return (_lines_with_orders(s).groupBy("vendor_id", "order_month").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("item_id", F.lit(log2_registers))).alias("approx_items"))
        .withColumn("approx_items", F.coalesce("approx_items", F.lit(0)).cast("long")))


def receipt_orders(s: Sources) -> DataFrame:
    """Each goods receipt with the order found through its lines (smallest po_id)."""
    pol = s.clean("purchase_order_lines").select("po_line_id", "po_id")
    via_lines = (s.clean("goods_receipt_lines").select("gr_id", "po_line_id")
                 .join(pol, "po_line_id").groupBy("gr_id").agg(F.min("po_id").alias("po_id")))
    po = s.clean("purchase_orders").select("po_id", "vendor_id", "po_date", "expected_delivery")
    return via_lines.join(po, "po_id")


def posted_receipt_orders(s: Sources) -> DataFrame:
    gr = s.clean("goods_receipts").where(F.col("gr_status") == POSTED).select("gr_id", "receipt_date")
    return gr.join(receipt_orders(s), "gr_id")


def approx_lead_time_quantiles(s: Sources, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile lead time per vendor over posted receipts."""
    r = posted_receipt_orders(s).withColumn("lead", F.datediff("receipt_date", "po_date"))
    return r.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.percentile_approx("lead", 0.5, accuracy).cast("int").alias("p50_lead_days"),
        F.percentile_approx("lead", 0.9, accuracy).cast("int").alias("p90_lead_days"))


def line_value_histogram(s: Sources, low: int = 0, high: int = 10000, buckets: int = 20) -> DataFrame:
    """Equal-width histogram of line values with underflow (0) and overflow (n+1) buckets.

    Buckets are computed in exact decimal arithmetic, so a value on a bucket
    edge lands in the bucket it starts.
    """
    width = (high - low) // buckets
    value = F.col("quantity") * F.col("agreed_unit_price")
    bucket = (F.when(value < low, F.lit(0)).when(value >= high, F.lit(buckets + 1))
              .otherwise(F.floor((value - low) / width) + 1)).cast("int")
    counted = (s.raw("purchase_order_lines").select(bucket.alias("bucket"))
               .groupBy("bucket").agg(F.count(F.lit(1)).alias("line_count")))
    inside = (F.col("bucket") >= 1) & (F.col("bucket") <= buckets)
    return counted.select(
        "bucket",
        F.when(inside, (F.col("bucket") - 1) * width + low).cast(T.DecimalType(10, 0))
        .alias("lower_bound"),
        "line_count")


def route_distances(s: Sources) -> DataFrame:
    """Distance from every vendor of the newest extract to every current warehouse.

    Every pair is asked for; the warehouses are a short reference list, which
    Spark sends to the vendors' tasks while it is small.
    """
    wh = (s.raw("warehouse_locations").where(F.col("is_current"))
          .select(F.struct("location_bk", F.col("latitude").cast("double").alias("lat"),
                           F.col("longitude").cast("double").alias("lon")).alias("w")))
    pairs = s.latest("vendor_master").select("vendor_id", "latitude", "longitude").crossJoin(wh)
    miles = haversine_distance("latitude", "longitude", "w.lat", "w.lon", "mi")
    return pairs.select("vendor_id", F.col("w.location_bk").alias("location_bk"),
                        miles.alias("distance_mi"),
                        haversine_distance("latitude", "longitude", "w.lat", "w.lon", "km")
                        .alias("distance_km"))


def url_breakdown(s: Sources, parameter: str = "ref") -> DataFrame:
    """Host, path and one query parameter of each vendor website (newest extract)."""
    v = s.latest("vendor_master").select("vendor_id", "website")
    return v.select("vendor_id", "website", url_host("website").alias("url_host"),
                    url_path("website").alias("url_path"),
                    url_parameter("website", parameter).alias(f"{parameter}_param"))


def safe_totals(s: Sources) -> DataFrame:
    """Received plus invoiced, and ordered minus received, NULL counted as zero."""
    pol = s.raw("purchase_order_lines")
    return pol.select(
        "po_line_id",
        safe_add("quantity_received", "quantity_invoiced").cast(T.DecimalType(11, 3))
        .alias("tracked_total"),
        safe_subtract("quantity", "quantity_received").cast(T.DecimalType(11, 3)).alias("net_open"))


def safe_ratios(s: Sources) -> DataFrame:
    """Invoiced over agreed unit price per invoice line; NULL for a zero or unknown price."""
    il = s.raw("invoice_lines").select("invoice_id", "line_number", "po_line_id",
                                       "invoiced_unit_price")
    pol = s.clean("purchase_order_lines").select("po_line_id", "agreed_unit_price")
    j = il.join(pol, "po_line_id", "left")
    return j.select("invoice_id", "line_number",
                    safe_divide(F.col("invoiced_unit_price").cast("double"),
                                F.when(F.col("agreed_unit_price") != 0,
                                       F.col("agreed_unit_price").cast("double")))
                    .alias("price_ratio"))


def hash_keys(s: Sources) -> DataFrame:
    """MD5 surrogate key of each invoice line's identifying fields."""
    il = s.raw("invoice_lines")
    return il.select("invoice_id", "line_number", "po_line_id",
                     surrogate_key("invoice_id", "line_number", "po_line_id").alias("surrogate_key"))


def top_vendors(s: Sources, k: int = 10) -> DataFrame:
    """The ``k`` vendor ids with most purchase orders (ties by vendor id)."""
    counted = s.raw("purchase_orders").groupBy("vendor_id").agg(F.count(F.lit(1)).alias("po_count"))
    top = counted.orderBy(F.col("po_count").desc(), F.col("vendor_id").asc()).limit(k)
    # The window runs over the k rows kept by the top-k, not over the table.
    w = Window.orderBy(F.col("po_count").desc(), F.col("vendor_id").asc())
    return top.select(F.row_number().over(w).alias("vendor_rank"), "vendor_id", "po_count")


def deduplicate_invoices(s: Sources) -> DataFrame:
    """The most recently updated invoice per vendor and exact vendor invoice number."""
    inv = s.raw("invoices")
    return deduplicate(inv, ["vendor_id", "invoice_number"],
                       [F.col("updated_at").desc(), F.col("invoice_id").desc()])


# ---------------------------------------------------------------------------
# The same results in plain SQL over the source tables (used by the tests).
# ---------------------------------------------------------------------------
OPEN_PO_BACKLOG_SQL = """
WITH rec AS (
  SELECT l.po_line_id, sum(l.quantity_received) AS received
  FROM (SELECT DISTINCT * FROM goods_receipt_lines) l
  JOIN goods_receipts g ON g.gr_id = l.gr_id
  WHERE g.gr_status = 'Posted' AND g.receipt_date <= DATE '2026-12-31'
  GROUP BY l.po_line_id)
SELECT p.po_line_id, p.po_id, o.vendor_id, p.item_id, p.quantity,
       CAST(coalesce(r.received, 0) AS DECIMAL(20,3)) AS received,
       CAST(p.quantity - coalesce(r.received, 0) AS DECIMAL(20,3)) AS outstanding,
       o.expected_delivery,
       CASE WHEN o.expected_delivery IS NOT NULL
            THEN greatest(DATE '2026-12-31' - o.expected_delivery, 0) END AS days_overdue,
       DATE '2026-12-31' - o.po_date AS age_days
FROM purchase_order_lines p
JOIN purchase_orders o ON o.po_id = p.po_id
LEFT JOIN rec r ON r.po_line_id = p.po_line_id
WHERE p.line_status <> 'Cancelled' AND p.quantity > 0 AND p.quantity > coalesce(r.received, 0)
"""

INVOICE_OVERBILLING_SQL = """
WITH billed AS (
  SELECT l.po_line_id, sum(l.quantity_billed) AS billed, count(DISTINCT l.invoice_id) AS invoice_count
  FROM (SELECT DISTINCT * FROM invoice_lines) l
  WHERE l.invoice_id IN (SELECT invoice_id FROM invoices)
  GROUP BY l.po_line_id),
rec AS (
  SELECT l.po_line_id, sum(l.quantity_received) AS received
  FROM (SELECT DISTINCT * FROM goods_receipt_lines) l
  JOIN goods_receipts g ON g.gr_id = l.gr_id
  WHERE g.gr_status = 'Posted' GROUP BY l.po_line_id)
SELECT p.po_line_id, CAST(b.billed AS DECIMAL(20,3)) AS billed,
       CAST(coalesce(r.received, 0) AS DECIMAL(20,3)) AS received,
       CAST(b.billed - coalesce(r.received, 0) AS DECIMAL(21,3)) AS excess,
       CAST(round((b.billed - coalesce(r.received, 0)) * p.agreed_unit_price, 2) AS DECIMAL(18,2))
         AS excess_value,
       b.invoice_count
FROM purchase_order_lines p JOIN billed b ON b.po_line_id = p.po_line_id
LEFT JOIN rec r ON r.po_line_id = p.po_line_id
WHERE b.billed > coalesce(r.received, 0)
"""

DUPLICATE_INVOICES_SQL = """
WITH n AS (
  SELECT *, lower(regexp_replace(invoice_number, '^\\s+|\\s+$', '', 'g')) AS normalised_number
  FROM invoices),
g AS (
  SELECT vendor_id, normalised_number, count(DISTINCT invoice_id) AS group_size,
         arg_min(invoice_id, (invoice_date, invoice_id)) AS first_invoice_id
  FROM n GROUP BY vendor_id, normalised_number HAVING count(DISTINCT invoice_id) >= 2)
SELECT n.invoice_id, n.vendor_id, n.normalised_number, g.group_size, g.first_invoice_id,
       n.invoice_id = g.first_invoice_id AS is_first, n.total_amount_claimed AS amount_claimed
FROM n JOIN g USING (vendor_id, normalised_number)
"""

DUPLICATE_VENDOR_CANDIDATES_SQL = """
WITH v AS (
  SELECT DISTINCT vendor_id, vendor_code,
         lower(regexp_replace(regexp_replace(vendor_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
           AS normalised_name
  FROM vendor_master WHERE extract_date = (SELECT max(extract_date) FROM vendor_master)),
g AS (SELECT normalised_name, count(DISTINCT vendor_code) AS group_codes FROM v
      GROUP BY normalised_name HAVING count(DISTINCT vendor_code) >= 2)
SELECT v.vendor_id, v.vendor_code, v.normalised_name, g.group_codes FROM v JOIN g USING (normalised_name)
"""

PAYMENT_AGING_SQL = """
WITH i AS (
  SELECT vendor_id, total_amount_claimed, DATE '2026-12-31' - due_date AS dpd FROM invoices
  WHERE invoice_date <= DATE '2026-12-31' AND invoice_status <> 'Paid')
SELECT vendor_id,
       CASE WHEN dpd IS NULL THEN 'no_due_date' WHEN dpd <= 0 THEN 'not_due' WHEN dpd <= 30 THEN '1-30'
            WHEN dpd <= 60 THEN '31-60' WHEN dpd <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       count(*) AS invoice_count, CAST(sum(total_amount_claimed) AS DECIMAL(28,2)) AS amount_claimed
FROM i GROUP BY ALL
"""

DAILY_PO_VOLUME_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS order_day
              FROM generate_series(DATE '2024-01-01', DATE '2026-11-30', INTERVAL 1 DAY) t(d)),
po AS (SELECT po_date, count(*) AS n, sum(total_amount) AS amt FROM purchase_orders GROUP BY po_date)
SELECT order_day, coalesce(n, 0) AS po_count, CAST(coalesce(amt, 0) AS DECIMAL(28,2)) AS committed
FROM days LEFT JOIN po ON po.po_date = days.order_day
"""

MONTHLY_VENDOR_SPEND_SQL = """
SELECT o.vendor_id, strftime(o.po_date, '%Y-%m') AS order_month, count(*) AS line_count,
       CAST(sum(round(l.quantity * l.agreed_unit_price, 2)) AS DECIMAL(28,2)) AS spend
FROM purchase_order_lines l JOIN purchase_orders o ON o.po_id = l.po_id
GROUP BY ALL
"""

LINE_VALUE_HISTOGRAM_SQL = """
WITH b AS (
  SELECT CASE WHEN quantity * agreed_unit_price < 0 THEN 0
              WHEN quantity * agreed_unit_price >= 10000 THEN 21
              ELSE CAST(floor(quantity * agreed_unit_price / 500) AS INTEGER) + 1 END AS bucket
  FROM purchase_order_lines)
SELECT bucket, CAST(CASE WHEN bucket BETWEEN 1 AND 20 THEN (bucket - 1) * 500 END AS DECIMAL(10,0))
         AS lower_bound,
       count(*) AS line_count
FROM b GROUP BY bucket
"""

URL_BREAKDOWN_SQL = """
WITH v AS (
  SELECT DISTINCT vendor_id, website FROM vendor_master
  WHERE extract_date = (SELECT max(extract_date) FROM vendor_master)),
h AS (
  SELECT vendor_id, website,
         replace(replace(replace(website, 'android-app://', ''), 'http://', ''), 'https://', '') AS hh,
         replace(replace(website, 'http://', ''), 'https://', '') AS pp
  FROM v)
SELECT vendor_id, website,
       split_part(split_part(hh, '/', 1), '?', 1) AS url_host,
       split_part(CASE WHEN strpos(pp, '/') > 0 THEN substr(pp, strpos(pp, '/') + 1)
                       WHEN strpos(pp, '?') > 0 THEN '' ELSE pp END, '?', 1) AS url_path,
       nullif(split_part(CASE WHEN strpos(website, 'ref=') > 0
                              THEN substr(website, strpos(website, 'ref=') + 4) END, '&', 1), '')
         AS ref_param
FROM h
"""

SAFE_TOTALS_SQL = """
SELECT po_line_id,
       CAST(coalesce(quantity_received, 0) + coalesce(quantity_invoiced, 0) AS DECIMAL(11,3))
         AS tracked_total,
       CAST(coalesce(quantity, 0) - coalesce(quantity_received, 0) AS DECIMAL(11,3)) AS net_open
FROM purchase_order_lines
"""

SAFE_RATIOS_SQL = """
SELECT i.invoice_id, i.line_number,
       CASE WHEN p.agreed_unit_price <> 0
            THEN CAST(i.invoiced_unit_price AS DOUBLE) / CAST(p.agreed_unit_price AS DOUBLE) END
         AS price_ratio
FROM invoice_lines i LEFT JOIN purchase_order_lines p ON p.po_line_id = i.po_line_id
"""

HASH_KEYS_SQL = """
SELECT invoice_id, line_number, po_line_id,
       md5(CAST(invoice_id AS VARCHAR) || '-' || CAST(line_number AS VARCHAR) || '-'
           || CAST(po_line_id AS VARCHAR)) AS surrogate_key
FROM invoice_lines
"""

TOP_VENDORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, vendor_id) AS INTEGER) AS vendor_rank,
       vendor_id, count(*) AS po_count
FROM purchase_orders GROUP BY vendor_id ORDER BY po_count DESC, vendor_id LIMIT 10
"""

DEDUPLICATE_INVOICES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor_id, invoice_number
                               ORDER BY updated_at DESC, invoice_id DESC) AS rn
  FROM invoices) WHERE rn = 1
"""

ROUTE_DISTANCES_SQL = """
WITH v AS (SELECT DISTINCT vendor_id, latitude, longitude FROM vendor_master
           WHERE extract_date = (SELECT max(extract_date) FROM vendor_master)),
w AS (SELECT location_bk, latitude, longitude FROM warehouse_locations WHERE is_current),
d AS (
  SELECT v.vendor_id, w.location_bk,
         2 * 3961.0 * asin(sqrt(pow(sin((radians(w.latitude) - radians(v.latitude)) / 2), 2)
           + cos(radians(v.latitude)) * cos(radians(w.latitude))
             * pow(sin((radians(w.longitude) - radians(v.longitude)) / 2), 2))) AS distance_mi
  FROM v CROSS JOIN w)
SELECT vendor_id, location_bk, distance_mi, distance_mi * 1.60934 AS distance_km FROM d
"""


# ---------------------------------------------------------------------------
# Supplier delivery and invoice controls
# ---------------------------------------------------------------------------
def vendor_on_time_in_full(s: Sources) -> DataFrame:
    """On-time and in-full delivery of PO lines per vendor and month of the due date.

    A PO line counts when its order has an expected delivery date and the
    line a positive quantity.  on_time: its first posted receipt is dated on
    or before the due date; in_full: all posted receipts together reach the
    ordered quantity; otif: the receipts dated on or before the due date
    already reach it.
    """
    gr = (s.clean("goods_receipts").where(F.col("gr_status") == POSTED)
          .select("gr_id", "receipt_date"))
    lines = s.clean("goods_receipt_lines").select("gr_id", "po_line_id", "quantity_received")
    po = (s.clean("purchase_orders").where(F.col("expected_delivery").isNotNull())
          .select("po_id", "vendor_id", "expected_delivery"))
    pol = (s.clean("purchase_order_lines").where(F.col("quantity") > 0)
           .select("po_line_id", "po_id", "quantity").join(po, "po_id"))
    due = pol.select("po_line_id", "expected_delivery")
    per_line = (lines.join(gr, "gr_id").join(due, "po_line_id")
                .groupBy("po_line_id").agg(
                    F.min("receipt_date").alias("first_receipt"),
                    F.sum("quantity_received").alias("received"),
                    F.sum(F.when(F.col("receipt_date") <= F.col("expected_delivery"),
                                 F.col("quantity_received")).otherwise(F.lit(0)))
                    .alias("received_by_due")))
    j = pol.join(per_line, "po_line_id", "left")
    on_time = F.coalesce(F.col("first_receipt") <= F.col("expected_delivery"), F.lit(False))
    in_full = F.coalesce(F.col("received") >= F.col("quantity"), F.lit(False))
    otif = F.coalesce(F.col("received_by_due") >= F.col("quantity"), F.lit(False))
    out = j.groupBy("vendor_id", F.date_format("expected_delivery", "yyyy-MM").alias("due_month")).agg(
        F.count(F.lit(1)).alias("po_lines"),
        F.count_if(on_time).alias("on_time_lines"),
        F.count_if(in_full).alias("in_full_lines"),
        F.count_if(otif).alias("otif_lines"))
    return out.withColumn("otif_rate", (F.col("otif_lines") / F.col("po_lines")).cast("double"))


def three_way_match_exceptions(s: Sources) -> DataFrame:
    """Invoice lines failing a three-way match computed from orders and receipts.

    The match status on the invoice is copied from the source system; this
    recomputes it.  An invoice line fails on price when its unit price
    differs from the PO line's agreed price, and on quantity when all
    invoice lines of the PO line together bill more than the posted receipts
    of that line.  A line whose PO line is missing has nothing to match and
    fails as no_po_line.  The source status is carried along for comparison.
    """
    inv = s.clean("invoices").select("invoice_id", "match_status")
    il = s.clean("invoice_lines").join(inv, "invoice_id")
    billed = il.groupBy("po_line_id").agg(F.sum("quantity_billed").alias("billed_on_po_line"))
    received = posted_received_by_line(s)
    pol = s.clean("purchase_order_lines").select("po_line_id", "agreed_unit_price",
                                                 F.lit(True).alias("_has_po_line"))
    j = (il.join(pol, "po_line_id", "left").join(billed, "po_line_id", "left")
         .join(received, "po_line_id", "left")
         .withColumn("received_on_po_line",
                     F.coalesce(F.col("received"), F.lit(0)).cast(T.DecimalType(20, 3))))
    price_bad = F.col("invoiced_unit_price") != F.col("agreed_unit_price")
    qty_bad = F.col("billed_on_po_line") > F.col("received_on_po_line")
    exception = (F.when(F.col("_has_po_line").isNull(), "no_po_line")
                 .when(price_bad & qty_bad, "price_and_quantity").when(price_bad, "price")
                 .when(qty_bad, "quantity"))
    return (j.withColumn("exception", exception).where(F.col("exception").isNotNull())
            .select("invoice_id", "line_number", "po_line_id", "invoiced_unit_price",
                    "agreed_unit_price",
                    F.col("billed_on_po_line").cast(T.DecimalType(20, 3)).alias("billed_on_po_line"),
                    "received_on_po_line", "exception",
                    F.col("match_status").alias("source_match_status")))


def item_price_drift(s: Sources) -> DataFrame:
    """How the agreed unit price of each item from each vendor moves from order date to order date.

    Lines are first combined per (vendor, item, order date): line count,
    lowest, highest and mean agreed price.  The window that compares each
    order date with the previous and the first one then runs over these
    combined rows, so a vendor and item holding a large share of all lines
    still give one row per order date, a group no longer than the calendar.
    Lines without an item, a price or an order header carry no price of an
    item from a vendor and are left out.  ``price_change_pct`` and
    ``change_since_first_pct`` are fractions, NULL where the earlier mean is
    zero or there is no earlier date.
    """
    po = s.clean("purchase_orders").where(F.col("vendor_id").isNotNull()).select(
        "po_id", "vendor_id", "po_date")
    lines = (s.clean("purchase_order_lines")
             .where(F.col("item_id").isNotNull() & F.col("agreed_unit_price").isNotNull())
             .select("po_id", "item_id", "agreed_unit_price").join(po, "po_id")
             .where(F.col("po_date").isNotNull()))
    per_date = lines.groupBy("vendor_id", "item_id", "po_date").agg(
        F.count(F.lit(1)).alias("po_lines"),
        F.min("agreed_unit_price").alias("min_unit_price"),
        F.max("agreed_unit_price").alias("max_unit_price"),
        (F.sum("agreed_unit_price").cast("double") / F.count(F.lit(1))).alias("avg_unit_price"))
    w = Window.partitionBy("vendor_id", "item_id").orderBy("po_date")
    first_w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("avg_unit_price").over(w)
    first = F.first("avg_unit_price").over(first_w)
    out = per_date.select(
        "*", F.row_number().over(w).alias("order_date_seq"),
        F.lag("po_date").over(w).alias("prev_po_date"),
        prev.alias("prev_avg_unit_price"),
        F.first("po_date").over(first_w).alias("first_po_date"),
        first.alias("first_avg_unit_price"))
    change = F.col("avg_unit_price") - F.col("prev_avg_unit_price")
    since_first = F.col("avg_unit_price") - F.col("first_avg_unit_price")
    return out.select(
        "vendor_id", "item_id", "po_date", "order_date_seq", "po_lines", "min_unit_price",
        "max_unit_price", "avg_unit_price", "prev_po_date", "prev_avg_unit_price",
        change.alias("price_change"),
        F.when(F.col("prev_avg_unit_price") != 0, change / F.col("prev_avg_unit_price"))
        .alias("price_change_pct"),
        "first_po_date",
        F.when(F.col("first_avg_unit_price") != 0, since_first / F.col("first_avg_unit_price"))
        .alias("change_since_first_pct"))


def suggested_vendor_compliance(s: Sources) -> DataFrame:
    """Per ordering vendor and order month: PO lines raised from requisition lines, and
    how many went to the vendor the requester suggested.

    A PO line counts when it names a requisition line (direct orders carry
    none; the inner join drops their NULL keys before the shuffle).  A line
    follows the suggestion when the order's vendor equals the requisition
    line's suggested vendor; lines with a suggestion that went elsewhere are
    counted with their committed value (quantity times agreed price, rounded
    per line).  Grouping combines map-side, so a vendor with most of the
    orders costs one partial row per task.
    """
    rl = s.clean("requisition_lines").select("requisition_line_id", "suggested_vendor_id")
    po = s.clean("purchase_orders").select("po_id", "vendor_id", "po_date")
    pol = s.clean("purchase_order_lines").select(
        "po_id", "requisition_line_id", "quantity", "agreed_unit_price")
    j = pol.join(rl, "requisition_line_id").join(po, "po_id")
    suggested = F.col("suggested_vendor_id").isNotNull()
    follows = F.coalesce(F.col("suggested_vendor_id") == F.col("vendor_id"), F.lit(False))
    elsewhere = suggested & ~follows
    value = money(F.col("quantity") * F.col("agreed_unit_price"))
    return j.groupBy("vendor_id", F.date_format("po_date", "yyyy-MM").alias("order_month")).agg(
        F.count(F.lit(1)).alias("po_lines_from_requisitions"),
        F.count_if(suggested).alias("lines_with_suggestion"),
        F.count_if(follows).alias("lines_to_suggested_vendor"),
        F.count_if(elsewhere).alias("lines_to_other_vendor"),
        F.coalesce(F.sum(F.when(elsewhere, value)), F.lit(0)).cast(T.DecimalType(28, 2))
        .alias("other_vendor_value"))


VENDOR_ON_TIME_IN_FULL_SQL = """
WITH gr AS (SELECT gr_id, receipt_date FROM goods_receipts WHERE gr_status = 'Posted'),
pol AS (SELECT l.po_line_id, l.quantity, o.vendor_id, o.expected_delivery
        FROM purchase_order_lines l JOIN purchase_orders o ON o.po_id = l.po_id
        WHERE o.expected_delivery IS NOT NULL AND l.quantity > 0),
r AS (SELECT l.po_line_id, min(g.receipt_date) AS first_receipt, sum(l.quantity_received) AS received,
             sum(CASE WHEN g.receipt_date <= p.expected_delivery THEN l.quantity_received ELSE 0 END)
               AS received_by_due
      FROM (SELECT DISTINCT * FROM goods_receipt_lines) l JOIN gr g ON g.gr_id = l.gr_id
      JOIN pol p ON p.po_line_id = l.po_line_id GROUP BY l.po_line_id)
SELECT p.vendor_id, strftime(p.expected_delivery, '%Y-%m') AS due_month, count(*) AS po_lines,
       count(*) FILTER (WHERE coalesce(r.first_receipt <= p.expected_delivery, false)) AS on_time_lines,
       count(*) FILTER (WHERE coalesce(r.received >= p.quantity, false)) AS in_full_lines,
       count(*) FILTER (WHERE coalesce(r.received_by_due >= p.quantity, false)) AS otif_lines,
       count(*) FILTER (WHERE coalesce(r.received_by_due >= p.quantity, false))::DOUBLE / count(*)
         AS otif_rate
FROM pol p LEFT JOIN r ON r.po_line_id = p.po_line_id
GROUP BY ALL
"""

THREE_WAY_MATCH_EXCEPTIONS_SQL = """
WITH il AS (SELECT l.*, i.match_status FROM (SELECT DISTINCT * FROM invoice_lines) l
            JOIN invoices i ON i.invoice_id = l.invoice_id),
b AS (SELECT po_line_id, sum(quantity_billed) AS billed FROM il GROUP BY po_line_id),
r AS (SELECT l.po_line_id, sum(l.quantity_received) AS received
      FROM (SELECT DISTINCT * FROM goods_receipt_lines) l JOIN goods_receipts g ON g.gr_id = l.gr_id
      WHERE g.gr_status = 'Posted' GROUP BY l.po_line_id),
j AS (SELECT il.invoice_id, il.line_number, il.po_line_id, il.invoiced_unit_price, p.agreed_unit_price,
             CAST(b.billed AS DECIMAL(20,3)) AS billed_on_po_line,
             CAST(coalesce(r.received, 0) AS DECIMAL(20,3)) AS received_on_po_line, il.match_status,
             p.po_line_id IS NULL AS no_po_line
      FROM il LEFT JOIN purchase_order_lines p ON p.po_line_id = il.po_line_id
      LEFT JOIN b ON b.po_line_id = il.po_line_id LEFT JOIN r ON r.po_line_id = il.po_line_id),
e AS (SELECT *, CASE WHEN no_po_line THEN 'no_po_line'
                     WHEN invoiced_unit_price <> agreed_unit_price AND billed_on_po_line > received_on_po_line
                       THEN 'price_and_quantity'
                     WHEN invoiced_unit_price <> agreed_unit_price THEN 'price'
                     WHEN billed_on_po_line > received_on_po_line THEN 'quantity' END AS exception
      FROM j)
SELECT invoice_id, line_number, po_line_id, invoiced_unit_price, agreed_unit_price, billed_on_po_line,
       received_on_po_line, exception, match_status AS source_match_status
FROM e WHERE exception IS NOT NULL
"""

ITEM_PRICE_DRIFT_SQL = """
WITH l AS (SELECT o.vendor_id, p.item_id, o.po_date, p.agreed_unit_price
           FROM purchase_order_lines p JOIN purchase_orders o ON o.po_id = p.po_id
           WHERE p.item_id IS NOT NULL AND p.agreed_unit_price IS NOT NULL
             AND o.vendor_id IS NOT NULL AND o.po_date IS NOT NULL),
d AS (SELECT vendor_id, item_id, po_date, count(*) AS po_lines,
             min(agreed_unit_price) AS min_unit_price, max(agreed_unit_price) AS max_unit_price,
             sum(agreed_unit_price)::DOUBLE / count(*) AS avg_unit_price
      FROM l GROUP BY ALL),
w AS (SELECT *, row_number() OVER (PARTITION BY vendor_id, item_id ORDER BY po_date) AS order_date_seq,
             lag(po_date) OVER (PARTITION BY vendor_id, item_id ORDER BY po_date) AS prev_po_date,
             lag(avg_unit_price) OVER (PARTITION BY vendor_id, item_id ORDER BY po_date)
               AS prev_avg_unit_price,
             first_value(po_date) OVER (PARTITION BY vendor_id, item_id ORDER BY po_date) AS first_po_date,
             first_value(avg_unit_price) OVER (PARTITION BY vendor_id, item_id ORDER BY po_date)
               AS first_avg_unit_price
      FROM d)
SELECT vendor_id, item_id, po_date, order_date_seq, po_lines, min_unit_price, max_unit_price,
       avg_unit_price, prev_po_date, prev_avg_unit_price, avg_unit_price - prev_avg_unit_price AS price_change,
       CASE WHEN prev_avg_unit_price <> 0
            THEN (avg_unit_price - prev_avg_unit_price) / prev_avg_unit_price END AS price_change_pct,
       first_po_date,
       CASE WHEN first_avg_unit_price <> 0
            THEN (avg_unit_price - first_avg_unit_price) / first_avg_unit_price END AS change_since_first_pct
FROM w
"""

SUGGESTED_VENDOR_COMPLIANCE_SQL = """
WITH j AS (SELECT o.vendor_id, o.po_date, r.suggested_vendor_id,
                  round(p.quantity * p.agreed_unit_price, 2) AS line_value
           FROM purchase_order_lines p
           JOIN (SELECT DISTINCT * FROM requisition_lines) r ON r.requisition_line_id = p.requisition_line_id
           JOIN purchase_orders o ON o.po_id = p.po_id),
f AS (SELECT *, suggested_vendor_id IS NOT NULL AS suggested,
             coalesce(suggested_vendor_id = vendor_id, false) AS follows FROM j)
SELECT vendor_id, strftime(po_date, '%Y-%m') AS order_month, count(*) AS po_lines_from_requisitions,
       count(*) FILTER (WHERE suggested) AS lines_with_suggestion,
       count(*) FILTER (WHERE follows) AS lines_to_suggested_vendor,
       count(*) FILTER (WHERE suggested AND NOT follows) AS lines_to_other_vendor,
       CAST(coalesce(sum(CASE WHEN suggested AND NOT follows THEN line_value END), 0) AS DECIMAL(28,2))
         AS other_vendor_value
FROM f GROUP BY ALL
"""
