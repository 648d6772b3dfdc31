"""Type-2 dimension loads: fingerprints, replay, nightly apply and their agreement."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from procurelake.functions.columns import OPEN_END, row_hash
from procurelake.operators.scd2 import apply_scd2, replay_load_counts, replay_scd2
from procurelake.plans.dimensions import VENDOR_SPEC
from procurelake.sources.schemas import VENDOR_MASTER

D1, D2, D3 = dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)
TS = dt.datetime(2026, 1, 1, 8, 0)


def vendor(vid, code, name, extract, contact="Ann", city="Oslo", country="NO", terms="NET30",
           status="Active"):
    # Made-up vendor rows for the tests.
    return (vid, code, name, contact, None, None, None, city, country, None, terms, status,
            None, None, None, TS, extract)


@pytest.fixture()
def history(spark):
    rows = [
        vendor(1, "V1", "Acme", D1),
        vendor(1, "V1", "Acme", D1),                      # exact repeat
        vendor(2, "V2", "Bolt", D1, contact=None, city=None),
        vendor(9, "V4", "Dup high id", D1),
        vendor(4, "V4", "Dup low id", D1),                # same code, smaller id wins
        vendor(1, "V1", "Acme Corp", D2),                 # tracked change
        vendor(4, "V4", "Dup low id", D2),
        vendor(3, "V3", "Cogs", D2),                      # new key
        vendor(1, "V1", "Acme Corp", D3),
        vendor(3, "V3", "Cogs", D3, country="SE"),        # untracked change only
        vendor(4, "V4", "DUP LOW ID", D3),                # case counts as a change
        vendor(5, "v1", "Acme lower", D3),                # codes compare exactly
    ]
    return spark.createDataFrame(rows, VENDOR_MASTER.schema).dropDuplicates(["vendor_id", "extract_date"])


def test_fingerprint_is_sha256_of_utf16le_text(spark):
    parts = ["Nordlys Tråd AS", "Ida Holm", "Bergen", "NET14", "Paused"]     # made up for this test
    got = spark.range(1).select(row_hash(*map(F.lit, parts))).first()[0]
    assert got == hashlib.sha256("|".join(parts).encode("utf-16-le")).hexdigest()


def test_fingerprint_treats_null_as_empty(spark):
    a, b = spark.range(1).select(
        row_hash(F.lit("x"), F.lit(None).cast("string")), row_hash(F.lit("x"), F.lit(""))).first()
    assert a == b


def test_replay_versions_and_keys(spark, history):
    dim = replay_scd2(history, VENDOR_SPEC)
    rows = {(r.vendor_bk, r.effective_start): r for r in dim.collect()}
    assert len(rows) == 7
    # First extract: codes V1, V2, V4 get keys 1..3 in code order.
    assert rows[("V1", D1)].vendor_sk == 1
    assert rows[("V2", D1)].vendor_sk == 2
    assert rows[("V4", D1)].vendor_sk == 3
    # Second extract: V1 changed and V3 is new, keys continue in code order.
    assert rows[("V1", D2)].vendor_sk == 4
    assert rows[("V3", D2)].vendor_sk == 5
    # Third extract: V4 changed (case), v1 is a new code.
    assert rows[("V4", D3)].vendor_sk == 6
    assert rows[("v1", D3)].vendor_sk == 7
    old = rows[("V1", D1)]
    assert (old.effective_end, old.is_current) == (D2 - dt.timedelta(days=1), False)
    assert old.dw_update_date == dt.datetime(2026, 2, 28)
    assert rows[("V1", D2)].effective_end == OPEN_END and rows[("V1", D2)].is_current
    assert rows[("V4", D1)].vendor_name == "Dup low id"
    # Missing optional text is stored as Unknown; absent keys stay current.
    assert rows[("V2", D1)].contact_name == "Unknown" and rows[("V2", D1)].city == "Unknown"
    assert rows[("V2", D1)].is_current
    # An untracked change (country) makes no version.
    assert ("V3", D3) not in rows


def test_replay_equals_nightly_loads_in_date_order(spark, history):
    replayed = replay_scd2(history, VENDOR_SPEC)
    state = spark.createDataFrame([], replayed.schema)
    for d in (D1, D2, D3):
        extract = history.where(F.col("extract_date") == d).drop("extract_date")
        state = apply_scd2(state, extract, VENDOR_SPEC, d).drop("_action")
        state = state.checkpoint()
    cols = VENDOR_SPEC.columns()
    assert sorted(map(tuple, state.select(*cols).collect())) == sorted(
        map(tuple, replayed.select(*cols).collect()))


def test_apply_keeps_null_fingerprint_and_closed_history(spark, history):
    schema = replay_scd2(history, VENDOR_SPEC).schema
    prior = spark.createDataFrame([
        # Made-up prior dimension: a version without fingerprint and a closed one.
        (1, "V1", "Old", "Ann", "Oslo", "NO", "Unknown", "NET30", "Active", D1, OPEN_END, True,
         None, TS, TS),
        (2, "V2", "Bolt", "Ann", "Oslo", "NO", "Unknown", "NET30", "Active", D1, D1, False,
         "abc", TS, TS),
    ], schema)
    extract = spark.createDataFrame([vendor(1, "V1", "New", D2), vendor(2, "V2", "Bolt", D2)],
                                    VENDOR_MASTER.schema).drop("extract_date")
    out = {(r.vendor_bk, r._action): r for r in apply_scd2(prior, extract, VENDOR_SPEC, D2).collect()}
    assert ("V1", "kept") in out and out[("V1", "kept")].vendor_name == "Old"
    assert ("V2", "closed") in out
    new = out[("V2", "inserted")]
    assert (new.vendor_sk, new.effective_start, new.is_current) == (3, D2, True)


def test_load_counts_law(spark, history):
    counts = {r.extract_date: r for r in replay_load_counts(history, VENDOR_SPEC).collect()}
    assert (counts[D1].inserted, counts[D1].expired, counts[D1].unchanged, counts[D1].absent) == (3, 0, 0, 0)
    assert (counts[D2].inserted, counts[D2].expired, counts[D2].unchanged, counts[D2].absent) == (2, 1, 1, 1)
    assert (counts[D3].inserted, counts[D3].expired, counts[D3].unchanged, counts[D3].absent) == (2, 1, 2, 1)
    distinct_codes = history.select("vendor_code").distinct().count()
    assert sum(c.inserted - c.expired for c in counts.values()) == distinct_codes
