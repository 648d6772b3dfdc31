"""Column expressions and generic operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from procurelake.functions import columns as C
from procurelake.operators import quality as dq
from procurelake.sources.readers import SchemaMismatchError, read_source
from procurelake.sources.schemas import INVOICE_LINES
from tests.conftest import data_root

D = decimal.Decimal


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_money_rounds_ties_away_from_zero(spark):
    r = one(spark, C.money(F.lit(D("0.125"))), C.money(F.lit(D("-0.125"))),
            C.money(F.lit(D("2.345")) * F.lit(D("1.0000"))))
    assert tuple(r) == (D("0.13"), D("-0.13"), D("2.35"))


def test_format_percent_rounds_before_formatting(spark):
    r = one(spark, C.format_percent(F.lit(D("1234.5050"))), C.format_percent(F.lit(D("-3.0000"))),
            C.format_percent(F.lit(D("0.1250"))), C.format_percent(F.lit(None).cast("decimal(8,4)")))
    assert tuple(r) == ("1,234.51%", "-3.00%", "0.13%", None)


def test_date_keys_inside_and_outside_the_calendar(spark):
    r = one(spark, C.date_key(F.lit(dt.date(2024, 3, 1))), C.date_key(F.lit(dt.date(2023, 12, 31))),
            C.date_key(F.lit(None).cast("date")), C.key_to_date(F.lit(20270105)),
            C.key_to_date(F.lit(0)))
    assert tuple(r) == (20240301, 0, 0, dt.date(2027, 1, 5), None)


def test_surrogate_key_of_a_null_field(spark):
    r = one(spark, C.surrogate_key(F.lit("x7"), F.lit(None).cast("string"), F.lit(12)),
            C.surrogate_key(F.lit("x7"), F.lit(""), F.lit(12)))
    assert r[0] == hashlib.md5(f"x7-{C.SURROGATE_NULL}-12".encode()).hexdigest()
    assert r[1] == hashlib.md5(b"x7--12").hexdigest()


def test_safe_arithmetic(spark):
    r = one(spark, C.safe_subtract(F.lit(None).cast("int"), F.lit(None).cast("int"), F.lit(2)),
            C.safe_add(F.lit(None).cast("int"), F.lit(3)), C.safe_divide(F.lit(6), F.lit(0)))
    assert tuple(r) == (-2, 3, None)


def test_width_bucket_edges(spark):
    r = one(spark, *[C.width_bucket(F.lit(v), 10, 60, 5) for v in (9, 10, 19, 20, 59, 60, 75)])
    assert tuple(r) == (0, 1, 1, 2, 5, 6, 6)


def test_haversine_distance(spark):
    # A quarter of the equator, and a degree of longitude at 60 degrees north.
    r = one(spark, *[C.haversine_distance(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(90.0), u) for u in ("mi", "km")],
            C.haversine_distance(F.lit(60.0), F.lit(7.0), F.lit(60.0), F.lit(8.0), "mi"),
            C.haversine_distance(F.lit(-3.5), F.lit(7.0), F.lit(-3.5), F.lit(7.0)))
    assert r[0] == pytest.approx(3961 * math.pi / 2) and r[1] == pytest.approx(r[0] * 1.60934)
    assert r[2] == pytest.approx(2 * 3961 * math.asin(0.5 * math.sin(math.pi / 360))) and r[3] == 0.0
    with pytest.raises(ValueError):
        C.haversine_distance("a", "b", "c", "d", "furlong")


@pytest.mark.parametrize("url,host,path,ref", [
    ("https://www.example.com/shop/item?ref=ad&x=1#top", "www.example.com", "shop/item", "ad"),
    ("example.com:8080/a/b", "example.com:8080", "a/b", None),
    # Only http and https are stripped from paths, so the cut falls inside the scheme.
    ("android-app://com.example.app/path", "com.example.app", "/com.example.app/path", None),
    ("http://example.com?xref=7", "example.com", "", "7"),
    ("http://example.com/p?ref=", "example.com", "p", None),
    ("plainhost", "plainhost", "plainhost", None),
])
def test_url_parts(spark, url, host, path, ref):
    # The URLs are made up for the test.
    r = one(spark, C.url_host(F.lit(url)), C.url_path(F.lit(url)), C.url_parameter(F.lit(url), "ref"))
    assert tuple(r) == (host, path, ref)


def test_exclusive_ranges_gap_modes(spark):
    df = spark.createDataFrame([
        ("a", 1, 3), ("a", 3, 5), ("a", 6, None),   # touching, then a gap, then an open end
    ], "p string, lo int, hi int")
    def fails(gaps):
        return sorted((r.lo, r.failed_test) for r in dq.mutually_exclusive_ranges(
            df, "lo", "hi", ["p"], gaps=gaps).collect())
    assert fails("allowed") == [(6, "lower_below_upper")]
    assert fails("required") == [(1, "upper_before_next"), (6, "lower_below_upper")]
    assert fails("not_allowed") == [(3, "upper_before_next"), (6, "lower_below_upper")]


def test_grouped_rowcount_checks(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "g int")
    b = spark.createDataFrame([(1,), (3,)], "g int")
    eq = {r.g: r.failures for r in dq.equal_rowcount(a, b, ["g"]).collect()}
    assert eq == {1: 1, 2: 0, 3: 0, None: 0}
    fewer = dq.fewer_rows_than(b, a).first()
    assert (fewer.count_model, fewer.count_compare, fewer.failures) == (2, 4, 0)
    same = dq.fewer_rows_than(b, b).first()
    assert same.failures == 1


def test_equality_precision_and_errors(spark):
    a = spark.createDataFrame([(1, 1.00001)], "id int, x double")
    b = spark.createDataFrame([(1, 1.00002)], "id int, x double")
    assert dq.equality(a, b, precision=4).count() == 0
    assert dq.equality(a, b, precision=8).count() == 2
    with pytest.raises(ValueError):
        dq.equality(a, b, compare_columns=["id"], exclude_columns=["x"])


def test_recency_and_at_least_one_on_empty_tables(spark):
    empty = spark.createDataFrame([], "g int, t timestamp_ntz, v int")
    assert dq.recency(empty, "t", "day", 1, dt.datetime(2027, 1, 1)).count() == 0
    assert dq.at_least_one(empty, "v").count() == 1


def test_schema_drift_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = read_source(spark, os.path.join(data_root(), "sf0.001"), INVOICE_LINES)
    # A made-up drifted delivery: the billed quantity arrives as a double.
    src.withColumn("quantity_billed", F.col("quantity_billed").cast("double")).write.parquet(
        os.path.join(folder, "invoice_lines.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_source(spark, folder, INVOICE_LINES)
