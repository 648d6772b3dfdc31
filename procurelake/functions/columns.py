"""Column expressions shared by the jobs.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation and never move rows through Python.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unknown members of the star schema.
UNKNOWN_SK = -1
UNKNOWN_DATE_SK = 0
OPEN_END = _dt.date(9999, 12, 31)

# Calendar covered by the date dimension; keys outside it resolve to 0.
CALENDAR_START = _dt.date(2024, 1, 1)
CALENDAR_END = _dt.date(2027, 12, 31)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_lit(value) -> Column:
    """A time-zone-free literal: a date, or a wall-clock datetime as timestamp_ntz.

    Built from text, so the value never shifts with the session or machine
    time zone (a plain ``lit(datetime)`` is a zoned timestamp).
    """
    if isinstance(value, _dt.datetime):
        return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(value, _dt.date):
        return F.lit(value)
    return F.lit(value)


def money(x: Column | str, scale: int = 2, precision: int = 18) -> Column:
    """Round once to ``scale`` decimals, ties away from zero, as decimal(p, s).

    Spark's ``round`` on decimals is HALF_UP, which is ties-away-from-zero for
    negative values as well.
    """
    return F.round(_c(x), scale).cast(T.DecimalType(precision, scale))


def date_key(d: Column | str, start: _dt.date = CALENDAR_START,
             end: _dt.date = CALENDAR_END) -> Column:
    """yyyyMMdd integer key of a date inside the calendar, else 0 (NULL too).

    Equivalent to a left join against a contiguous date dimension, but
    computed in place, so no join or broadcast is needed.
    """
    d = _c(d)
    key = F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)
    return (F.when(d.between(F.lit(start), F.lit(end)), key)
            .otherwise(F.lit(UNKNOWN_DATE_SK)).cast(T.IntegerType()))


def key_to_date(k: Column | str) -> Column:
    """The calendar day of a yyyyMMdd key; NULL for the unknown key 0."""
    k = _c(k)
    return F.when(k > 0, F.to_date(k.cast("string"), "yyyyMMdd"))


def sk_or_unknown(c: Column | str) -> Column:
    return F.coalesce(_c(c), F.lit(UNKNOWN_SK).cast(T.LongType()))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` (date boundaries crossed)."""
    return F.datediff(F.to_date(_c(later)), F.to_date(_c(earlier))).cast(T.IntegerType())


def format_percent(x: Column | str) -> Column:
    """'1,234.50%': two decimals with comma thousands separators, NULL stays NULL.

    The value is first rounded half away from zero, because ``format_number``
    itself rounds half-even.
    """
    x = _c(x)
    return F.when(x.isNotNull(),
                  F.concat(F.format_number(F.round(x, 2), 2), F.lit("%")))


def row_hash(*parts: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-16LE text of ``parts`` joined by '|'.

    NULL parts hash as the empty string.  Text is encoded as UTF-16LE so the
    fingerprints equal those of the source warehouse, which hashes NVARCHAR.
    """
    text = F.concat_ws("|", *[F.coalesce(_c(p).cast("string"), F.lit("")) for p in parts])
    return F.sha2(F.encode(text, "UTF-16LE"), 256)


def bool_flag_text(c: Column | str) -> Column:
    """A boolean written '1' or '0' (NULL stays NULL)."""
    c = _c(c)
    return F.when(c, F.lit("1")).when(~c, F.lit("0"))


# Text that stands for a NULL field inside a surrogate key.
SURROGATE_NULL = "<missing>"


def surrogate_key(*fields: Column | str, legacy_null_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-'.

    A NULL field is replaced by a fixed sentinel text (or by '' in legacy
    mode) so that NULL and the empty string key differently.
    """
    null_text = F.lit("" if legacy_null_as_empty else SURROGATE_NULL)
    return F.md5(F.concat_ws("-", *[F.coalesce(_c(f).cast("string"), null_text) for f in fields]))


def safe_add(*fields: Column | str) -> Column:
    """Sum of the fields with NULL counted as zero."""
    return reduce(lambda a, b: a + b, [F.coalesce(_c(f), F.lit(0)) for f in fields])


def safe_subtract(*fields: Column | str) -> Column:
    """First field minus the others, NULL counted as zero."""
    vals = [F.coalesce(_c(f), F.lit(0)) for f in fields]
    return reduce(lambda a, b: a - b, vals)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Ratio, NULL when the denominator is zero or NULL (never an error)."""
    return F.try_divide(_c(numerator), _c(denominator))


def width_bucket(value: Column | str, min_value, max_value, num_buckets: int) -> Column:
    """Standard equal-width bucket: 0 below the range, n+1 from the maximum up."""
    return F.width_bucket(_c(value), F.lit(min_value), F.lit(max_value), F.lit(num_buckets))


EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance in miles (radius 3961) or kilometres."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    la1, lo1, la2, lo2 = (F.radians(_c(v)) for v in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    miles = 2 * EARTH_RADIUS_MI * F.asin(F.sqrt(a))
    return miles * KM_PER_MILE if unit == "km" else miles


def _before(text: Column, sep: str) -> Column:
    """Text before the first ``sep`` (all of it when absent)."""
    return F.substring_index(text, sep, 1)


def url_host(url: Column | str) -> Column:
    """Host of a URL by text rules: schemes removed, cut at '/' then '?'; ports stay."""
    u = _c(url)
    for scheme in ("android-app://", "http://", "https://"):
        u = F.replace(u, F.lit(scheme), F.lit(""))
    return _before(_before(u, "/"), "?")


def url_path(url: Column | str) -> Column:
    """Path of a URL without its leading slash, cut at '?'; fragments stay."""
    u = _c(url)
    for scheme in ("http://", "https://"):
        u = F.replace(u, F.lit(scheme), F.lit(""))
    slash = F.instr(u, "/")
    rest = (F.when(slash > 0, u.substr(slash + 1, F.lit(1 << 30)))
            .when(F.instr(u, "?") > 0, F.lit(""))
            .otherwise(u))
    return _before(rest, "?")


def url_parameter(url: Column | str, name: str) -> Column:
    """Text after the first '``name``=' up to the next '&'; NULL if absent or empty.

    The name also matches inside a longer parameter name ('xref=' holds 'ref=').
    """
    u = _c(url)
    marker = f"{name}="
    pos = F.instr(u, marker)
    value = F.when(pos > 0, u.substr(pos + len(marker), F.lit(1 << 30)))
    return F.nullif(_before(value, "&"), F.lit(""))
