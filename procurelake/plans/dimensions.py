"""Dimension jobs: the three type-2 dimensions and their companions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelake.functions.columns import bool_flag_text, row_hash
from procurelake.operators.scd2 import (
    SCD2Spec,
    apply_scd2,
    extract_rows,
    replay_load_counts,
    replay_scd2,
    tracked_changes,
)
from procurelake.operators.lookups import bounded_broadcast
from procurelake.sources.readers import Sources, latest_extract_date

# Stored stand-in for missing optional vendor text.
UNKNOWN_TEXT = "Unknown"
# Stored stand-in for a missing general-ledger account.
DEFAULT_GL_ACCOUNT = "00000"


VENDOR_SPEC = SCD2Spec(
    dimension="vendor",
    source_id="vendor_id",
    source_code="vendor_code",
    sk="vendor_sk",
    bk="vendor_bk",
    hash_parts=lambda: [F.col(c) for c in
                        ("vendor_name", "contact_name", "city", "payment_terms", "vendor_status")],
    attributes=lambda: {
        "vendor_name": F.col("vendor_name"),
        "contact_name": F.coalesce("contact_name", F.lit(UNKNOWN_TEXT)),
        "city": F.coalesce("city", F.lit(UNKNOWN_TEXT)),
        "country": F.coalesce("country", F.lit(UNKNOWN_TEXT)),
        "tax_id": F.coalesce("tax_id", F.lit(UNKNOWN_TEXT)),
        "payment_terms": F.col("payment_terms"),
        "vendor_status": F.col("vendor_status"),
    },
    with_update_date=True,
)

PRODUCT_SPEC = SCD2Spec(
    dimension="product",
    source_id="item_id",
    source_code="item_code",
    sk="product_sk",
    bk="product_bk",
    hash_parts=lambda: [F.col(c) for c in ("item_name", "description", "unit_of_measure",
                                           "item_category", "accounting_type", "gl_account")],
    attributes=lambda: {
        "product_name": F.col("item_name"),
        "description": F.coalesce("description", F.lit("")),
        "unit_of_measure": F.col("unit_of_measure"),
        "category": F.col("item_category"),
        "accounting_type": F.col("accounting_type"),
        "gl_account": F.coalesce("gl_account", F.lit(DEFAULT_GL_ACCOUNT)),
    },
)

EMPLOYEE_SPEC = SCD2Spec(
    dimension="employee",
    source_id="employee_id",
    source_code="employee_code",
    sk="employee_sk",
    bk="employee_bk",
    hash_parts=lambda: [F.col("full_name"), F.col("email"), F.col("department"),
                        F.col("job_title"), bool_flag_text("is_active")],
    attributes=lambda: {
        "full_name": F.col("full_name"),
        "email": F.col("email"),
        "department": F.col("department"),
        "job_title": F.col("job_title"),
        "is_active": F.col("is_active"),
    },
)

DIMENSIONS = {"vendor": ("vendor_master", VENDOR_SPEC),
              "product": ("item_master", PRODUCT_SPEC),
              "employee": ("employees", EMPLOYEE_SPEC)}


def dim_vendor(sources: Sources) -> DataFrame:
    """Type-2 vendor dimension replayed from every vendor extract."""
    return replay_scd2(sources.clean("vendor_master"), VENDOR_SPEC)


def dim_product(sources: Sources) -> DataFrame:
    """Type-2 product dimension replayed from every item extract."""
    return replay_scd2(sources.clean("item_master"), PRODUCT_SPEC)


def dim_employee(sources: Sources) -> DataFrame:
    """Type-2 employee dimension replayed from every employee extract."""
    return replay_scd2(sources.clean("employees"), EMPLOYEE_SPEC)


def version_counts(dim: DataFrame) -> DataFrame:
    """Versions inserted and expired per extract: (part, action, row_count)."""
    inserted = dim.select(F.col("effective_start").alias("part"), F.lit("inserted").alias("action"))
    expired = dim.where(~F.col("is_current")).select(
        F.date_add("effective_end", 1).alias("part"), F.lit("expired").alias("action"))
    return inserted.unionByName(expired).groupBy("part", "action").agg(
        F.count(F.lit(1)).alias("row_count"))


def nightly_load(sources: Sources, dimension: str, prior: DataFrame | None = None) -> DataFrame:
    """One nightly type-2 load of the newest extract of ``dimension``.

    ``prior`` is the stored dimension before the load; without one it is
    rebuilt from every earlier extract, which is what a warehouse holds the
    night before.  The newest extract is applied with that date as the load
    date.  The result is the next dimension state with ``load_action``:
    'closed' (history passed through), 'kept', 'expired' or 'inserted'; it
    equals the replay of all extracts.
    """
    table, spec = DIMENSIONS[dimension]
    rows = sources.clean(table)
    newest = latest_extract_date(sources.raw(table))
    if prior is None:
        earlier = rows.where(F.col("extract_date") < F.lit(newest)) if newest else rows.limit(0)
        prior = replay_scd2(earlier, spec)
    if newest is None:
        return prior.withColumn("load_action", F.lit("kept"))
    extract = rows.where(F.col("extract_date") == F.lit(newest)).drop("extract_date")
    return apply_scd2(prior, extract, spec, newest).withColumnRenamed("_action", "load_action")


def vendor_change_detection(sources: Sources) -> DataFrame:
    """Per vendor code and extract: fingerprint, previous extract and change kind."""
    rows = extract_rows(sources.clean("vendor_master"), VENDOR_SPEC)
    return tracked_changes(rows, VENDOR_SPEC).select(
        F.col("vendor_bk").alias("vendor_code"), "extract_date",
        F.col("source_row_hash").alias("row_hash"), "previous_extract_date", "change_kind")


def dim_load_counts(sources: Sources) -> DataFrame:
    """Expired, inserted, unchanged and absent versions per dimension and extract."""
    parts = [replay_load_counts(sources.clean(table), spec)
             for table, spec in DIMENSIONS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_master_rows(sources: Sources) -> DataFrame:
    """One row per vendor id from its newest extract, flagged when that is the last one."""
    vm = sources.raw("vendor_master")
    last = latest_extract_date(vm)
    w = Window.partitionBy("vendor_id").orderBy(F.col("extract_date").desc())
    newest = vm.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return newest.select(
        "vendor_id", "vendor_code", "vendor_name", "contact_name", "city", "country",
        "tax_id", "payment_terms", "vendor_status", "extract_date",
        (F.col("extract_date") == F.lit(last)).alias("in_latest_extract"))


def mask_text(c, secret: str) -> F.Column:
    """Replace a value by a keyed digest; NULL, '' and 'Unknown' pass unchanged.

    Equal inputs mask equally within a column, and a digest tagged with a
    prefix can never equal a real original value.
    """
    col = F.col(c) if isinstance(c, str) else c
    digest = F.concat(F.lit("masked:"), F.substring(F.sha2(F.concat(F.lit(secret), col), 256), 1, 24))
    return (F.when(col.isNull(), F.lit(None).cast("string"))
            .when(col.isin("", UNKNOWN_TEXT), col)
            .otherwise(digest))


def pii_masking(dim_employee_df: DataFrame, dim_vendor_df: DataFrame,
                secret: str) -> DataFrame:
    """Masked copies of both people-bearing dimensions, as one union.

    Who knows ``secret`` can test guesses against the masked values, so it
    belongs in the session's settings, not in code.
    """
    emp = dim_employee_df.select(
        F.lit("employee").alias("dimension"), F.col("employee_sk").alias("sk"),
        F.col("employee_bk").alias("bk"),
        mask_text("full_name", secret).alias("masked_1"), mask_text("email", secret).alias("masked_2"),
        "effective_start", "effective_end", "is_current")
    ven = dim_vendor_df.select(
        F.lit("vendor").alias("dimension"), F.col("vendor_sk").alias("sk"),
        F.col("vendor_bk").alias("bk"),
        mask_text("contact_name", secret).alias("masked_1"), mask_text("tax_id", secret).alias("masked_2"),
        "effective_start", "effective_end", "is_current")
    return emp.unionByName(ven)


# Receiving warehouse per item, first matching rule wins.
LOCATION_OFFICE = "WH-SUPP-03"
LOCATION_NETWORK = "WH-NET-04"
LOCATION_IT = "WH-IT-02"
LOCATION_DEFAULT = "WH-CORP-01"


def routed_location_bk(category, code) -> F.Column:
    """Warehouse code for an item: Office, network hardware, other hardware, else default."""
    cat = F.col(category) if isinstance(category, str) else category
    cd = F.col(code) if isinstance(code, str) else code
    return (F.when(cat == "Office", F.lit(LOCATION_OFFICE))
            .when((cat == "Hardware") & cd.contains("SWITCH"), F.lit(LOCATION_NETWORK))
            .when(cat == "Hardware", F.lit(LOCATION_IT))
            .otherwise(F.lit(LOCATION_DEFAULT)))


def current_locations(sources: Sources) -> DataFrame:
    """Current warehouse versions, bk -> sk.  The table is a fixed handful of rows."""
    return (sources.raw("warehouse_locations").where(F.col("is_current"))
            .groupBy("location_bk").agg(F.max("location_sk").alias("location_sk")))


# Warehouse rows a job may inline into every task; the table holds a handful.
MAX_LOCATIONS = 10_000


def location_lookup(sources: Sources) -> DataFrame:
    """:func:`current_locations`, broadcast when it holds at most ``MAX_LOCATIONS`` rows."""
    return bounded_broadcast(current_locations(sources), MAX_LOCATIONS)


def location_routing(sources: Sources) -> DataFrame:
    """Every item of the latest item extract with its receiving warehouse."""
    items = sources.latest("item_master").dropDuplicates(["item_id"])
    routed = items.select("item_id", "item_code", "item_category",
                          routed_location_bk("item_category", "item_code").alias("location_bk"))
    return (routed.join(location_lookup(sources), "location_bk", "left")
            .select("item_id", "item_code", "item_category", "location_bk",
                    F.coalesce("location_sk", F.lit(-1)).cast("int").alias("location_sk")))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the source tables (used by the tests).
# ---------------------------------------------------------------------------
def utf16le_sha256_sql(text_sql: str) -> str:
    """SQL for the hex SHA-256 of a non-empty text's UTF-16LE bytes (surrogate pairs too)."""
    cp = "unicode(ch)"
    hi = f"(55296 + (({cp} - 65536) // 1024))"
    lo = f"(56320 + (({cp} - 65536) % 1024))"
    unit = (f"CASE WHEN {cp} < 65536 THEN printf('%02x%02x', {cp} % 256, {cp} // 256) "
            f"ELSE printf('%02x%02x%02x%02x', {hi} % 256, {hi} // 256, {lo} % 256, {lo} // 256) END")
    return (f"sha256(from_hex(array_to_string(list_transform(string_split({text_sql}, ''), "
            f"lambda ch: {unit}), '')))")


def _fingerprint_sql(parts: list[str]) -> str:
    return "concat_ws('|', " + ", ".join(f"coalesce({p}, '')" for p in parts) + ")"


def _scd2_sql(table: str, code: str, id_col: str, hash_parts: list[str],
              attributes: list[tuple[str, str]], sk: str, bk: str, update_date: bool) -> str:
    attrs = ", ".join(f"{expr} AS {name}" for name, expr in attributes)
    names = ", ".join(name for name, _ in attributes)
    upd = (", coalesce(CAST(next_start AS TIMESTAMP), CAST(extract_date AS TIMESTAMP)) "
           "AS dw_update_date") if update_date else ""
    return f"""
WITH first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {code}, extract_date ORDER BY {id_col}) AS rn
                 FROM {table}) WHERE rn = 1),
fp AS (
  SELECT {code} AS {bk}, extract_date, {attrs}, {_fingerprint_sql(hash_parts)} AS fp_text
  FROM first_rows),
changes AS (
  SELECT *, lag(fp_text) OVER (PARTITION BY {bk} ORDER BY extract_date) AS prev_fp,
            lag(extract_date) OVER (PARTITION BY {bk} ORDER BY extract_date) AS prev_date
  FROM fp),
versions AS (
  SELECT *, lead(extract_date) OVER (PARTITION BY {bk} ORDER BY extract_date) AS next_start
  FROM changes WHERE prev_date IS NULL OR prev_fp <> fp_text)
SELECT row_number() OVER (ORDER BY extract_date, {bk}) AS {sk}, {bk}, {names},
       extract_date AS effective_start,
       coalesce(CAST(next_start - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS effective_end,
       next_start IS NULL AS is_current,
       {utf16le_sha256_sql('fp_text')} AS source_row_hash,
       CAST(extract_date AS TIMESTAMP) AS dw_insert_date{upd}
FROM versions
"""


DIM_VENDOR_SQL = _scd2_sql(
    "vendor_master", "vendor_code", "vendor_id",
    ["vendor_name", "contact_name", "city", "payment_terms", "vendor_status"],
    [("vendor_name", "vendor_name"), ("contact_name", "coalesce(contact_name, 'Unknown')"),
     ("city", "coalesce(city, 'Unknown')"), ("country", "coalesce(country, 'Unknown')"),
     ("tax_id", "coalesce(tax_id, 'Unknown')"), ("payment_terms", "payment_terms"),
     ("vendor_status", "vendor_status")],
    "vendor_sk", "vendor_bk", True)

DIM_PRODUCT_SQL = _scd2_sql(
    "item_master", "item_code", "item_id",
    ["item_name", "description", "unit_of_measure", "item_category", "accounting_type", "gl_account"],
    [("product_name", "item_name"), ("description", "coalesce(description, '')"),
     ("unit_of_measure", "unit_of_measure"), ("category", "item_category"),
     ("accounting_type", "accounting_type"), ("gl_account", "coalesce(gl_account, '00000')")],
    "product_sk", "product_bk", False)

DIM_EMPLOYEE_SQL = _scd2_sql(
    "employees", "employee_code", "employee_id",
    ["full_name", "email", "department", "job_title",
     "CASE WHEN is_active THEN '1' WHEN NOT is_active THEN '0' END"],
    [("full_name", "full_name"), ("email", "email"), ("department", "department"),
     ("job_title", "job_title"), ("is_active", "is_active")],
    "employee_sk", "employee_bk", False)

VENDOR_CHANGE_DETECTION_SQL = f"""
WITH first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vendor_code, extract_date ORDER BY vendor_id)
                   AS rn FROM vendor_master) WHERE rn = 1),
fp AS (
  SELECT vendor_code, extract_date,
         {_fingerprint_sql(["vendor_name", "contact_name", "city", "payment_terms", "vendor_status"])}
           AS fp_text
  FROM first_rows),
c AS (
  SELECT *, lag(extract_date) OVER (PARTITION BY vendor_code ORDER BY extract_date) AS previous_extract_date,
            lag(fp_text) OVER (PARTITION BY vendor_code ORDER BY extract_date) AS prev_fp
  FROM fp)
SELECT vendor_code, extract_date, {utf16le_sha256_sql('fp_text')} AS row_hash, previous_extract_date,
       CASE WHEN previous_extract_date IS NULL THEN 'new' WHEN prev_fp <> fp_text THEN 'changed'
            ELSE 'same' END AS change_kind
FROM c
"""

LATEST_MASTER_ROWS_SQL = """
SELECT vendor_id, vendor_code, vendor_name, contact_name, city, country, tax_id, payment_terms,
       vendor_status, extract_date,
       extract_date = (SELECT max(extract_date) FROM vendor_master) AS in_latest_extract
FROM (SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY extract_date DESC) AS rn
      FROM vendor_master) WHERE rn = 1
"""

LOCATION_ROUTING_SQL = """
WITH items AS (
  SELECT DISTINCT item_id, item_code, item_category FROM item_master
  WHERE extract_date = (SELECT max(extract_date) FROM item_master)),
routed AS (
  SELECT *, CASE WHEN item_category = 'Office' THEN 'WH-SUPP-03'
                 WHEN item_category = 'Hardware' AND contains(item_code, 'SWITCH') THEN 'WH-NET-04'
                 WHEN item_category = 'Hardware' THEN 'WH-IT-02'
                 ELSE 'WH-CORP-01' END AS location_bk
  FROM items)
SELECT r.item_id, r.item_code, r.item_category, r.location_bk,
       CAST(coalesce(l.location_sk, -1) AS INTEGER) AS location_sk
FROM routed r
LEFT JOIN (SELECT location_bk, max(location_sk) AS location_sk FROM warehouse_locations
           WHERE is_current GROUP BY location_bk) l USING (location_bk)
"""


def _load_counts_sql(dimension: str, table: str, code: str, id_col: str, hash_parts: list[str]) -> str:
    return f"""
SELECT '{dimension}' AS dimension, extract_date, expired, inserted, unchanged,
       CAST(sum(new_keys) OVER (ORDER BY extract_date) - present AS BIGINT) AS absent
FROM (
  SELECT extract_date,
         count(*) FILTER (WHERE kind = 'changed') AS expired,
         count(*) FILTER (WHERE kind <> 'same') AS inserted,
         count(*) FILTER (WHERE kind = 'same') AS unchanged,
         count(*) FILTER (WHERE kind = 'new') AS new_keys,
         count(*) AS present
  FROM (
    SELECT extract_date,
           CASE WHEN lag(extract_date) OVER w IS NULL THEN 'new'
                WHEN lag(fp) OVER w <> fp THEN 'changed' ELSE 'same' END AS kind
    FROM (SELECT {code}, extract_date, {_fingerprint_sql(hash_parts)} AS fp
          FROM (SELECT *, row_number() OVER (PARTITION BY {code}, extract_date ORDER BY {id_col}) AS rn
                FROM {table}) WHERE rn = 1)
    WINDOW w AS (PARTITION BY {code} ORDER BY extract_date))
  GROUP BY extract_date)
"""


DIM_LOAD_COUNTS_SQL = " UNION ALL ".join([
    _load_counts_sql("vendor", "vendor_master", "vendor_code", "vendor_id",
                     ["vendor_name", "contact_name", "city", "payment_terms", "vendor_status"]),
    _load_counts_sql("product", "item_master", "item_code", "item_id",
                     ["item_name", "description", "unit_of_measure", "item_category",
                      "accounting_type", "gl_account"]),
    _load_counts_sql("employee", "employees", "employee_code", "employee_id",
                     ["full_name", "email", "department", "job_title",
                      "CASE WHEN is_active THEN '1' WHEN NOT is_active THEN '0' END"]),
])

DIM_VENDOR_NIGHTLY_LOAD_SQL = f"""
WITH d AS ({DIM_VENDOR_SQL}),
m AS (SELECT max(extract_date) AS newest FROM vendor_master)
SELECT d.*, CASE WHEN d.effective_start = m.newest THEN 'inserted'
                 WHEN NOT d.is_current AND d.effective_end = m.newest - 1 THEN 'expired'
                 WHEN d.is_current THEN 'kept' ELSE 'closed' END AS load_action
FROM d CROSS JOIN m
"""
