"""Find personal data: fixed patterns, plus proposals that boosted trees accept.

High-recall generators propose overlapping spans, far more than are right.
Gradient-boosted trees judge each proposal by its format and by the text
around it.  They learn from proposals that are known to be right (the fixed
patterns confirm them) or wrong (they cut through a confirmed span or fail
their kind's check), and a threshold calibrated on such proposals kept out of
training decides which of the open ones count.  Everything is column expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.documents import id_and_text, read_documents
from procurelake.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

# The fixed patterns, with possessive repeats and a look back so that long runs
# of letters or digits are read once.  A match may also start where the last
# one ended (\G).
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Wider proposals: written-out addresses, local numbers, other separators.
PROPOSALS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}"
             r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]{2,63}){1,4}",
    "ip": r"[0-9]{1,4}(?:[.:][0-9]{1,4}){2,5}",
    "card": r"[0-9]{4}(?:[\x20./-]?[0-9]{2,6}){2,4}",
    "phone": PATTERNS["phone"] + r"|\(?[0-9]{2,4}\)?[\x20./-][0-9]{3,4}(?:[\x20./-][0-9]{2,4}){0,2}",
}
FEATURES = ("kind_code", "length", "digits", "letters", "blanks", "dots", "dashes", "brackets", "longest",
            "opens_word", "closes_word", "plus_before", "digit_before", "digit_after", "near_digits", "near_marks")
SPAN = "struct<start:int,end:int,value:string>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, value), in code points."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    begin = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{SPAN}>)").alias("spans"))

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        return F.struct(end.alias("at"), F.concat(a["spans"], F.array(
            F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value")))).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)),
                       lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    return F.aggregate(pairs, begin, step)["spans"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid(kind: str, value: Column) -> Column:
    """Whether a match of a fixed pattern counts."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) < 3)
                        | ((F.length(part(p)) == 3) & (part(p) <= "255")))
    count = F.length(_digits(value))
    return count.between(12, 19) & F.call_function("luhn_check", _digits(value)) if kind == "card" else count.between(9, 15)


def refuted(kind: Column, value: Column) -> Column:
    """Whether a proposal cannot be of its kind, however it is written."""
    count, parts = F.length(_digits(value)), F.split(value, "[.:]")
    years = value.rlike(r"^(?:19|20)[0-9]{2}[\x20./-](?:19|20)[0-9]{2}$")
    return (F.when(kind == "ip", (F.size(parts) != 4) | ~valid("ip", F.array_join(parts, ".")))
            .when(kind == "card", ~valid("card", value))
            .when(kind == "phone", ~count.between(7, 15) | years).otherwise(F.lit(False)))


def _spans(text: Column, patterns: dict[str, str], checked: bool) -> Column:
    """All kinds' matches in one array; texts without an @, (at) or digit are not searched."""
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)")

    def of(kind: str) -> Column:
        found = matches(text, patterns[kind])
        if checked:
            found = F.filter(found, lambda s: valid(kind, s["value"]))
        able = text.rlike(r"@|\(at\)|\[at\]" if kind == "email" else
                          r"\+[0-9]" if kind == "phone" and checked else "[0-9]")
        return F.when(able, F.transform(found, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            s["value"].alias("value")))).otherwise(none)

    return F.concat(*map(of, KINDS))


def _order(kind: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, KINDS)), kind)


def proposal_features(rows: DataFrame) -> DataFrame:
    """Numbers that describe a proposal (kind, value, before, after).

    Phone numbers are described without their country code, so that those
    written with one show what the others look like.
    """
    count = lambda c, chars: F.length(c) - F.length(F.regexp_replace(c, f"[{chars}]", ""))
    v, before, after = F.col("value"), F.col("before"), F.col("after")
    v = F.when(F.col("kind") == "phone", F.regexp_replace(
        v, r"^\+(?:[0-9]{1,3}(?:[\x20.-]+|(?=\()))?", "")).otherwise(v)
    numbers = {
        "kind_code": _order(F.col("kind")), "length": F.length(v), "digits": count(v, "0-9"),
        "letters": count(v, "A-Za-z"), "blanks": count(v, " "), "dots": count(v, "."),
        "dashes": count(v, "/-"), "brackets": count(v, "()"),
        "longest": F.array_max(F.transform(F.split(v, "[^0-9]+"), F.length)),
        "opens_word": before.rlike(r"(^|\s)$"), "closes_word": after.rlike(r"^([.,;]?\s|[.,;]?$)"),
        "plus_before": before.rlike(r"\+[0-9 (]*$"), "digit_before": before.rlike(r"[0-9][ .()-]*$"),
        "digit_after": after.rlike(r"^[ .()-]*[0-9]"), "near_digits": count(F.concat(before, after), "0-9"),
        "near_marks": count(F.concat(before, after), "=:#$%&|<>"),
    }
    return rows.withColumns({name: c.cast("double") for name, c in numbers.items()})


def accepted_proposals(proposals: DataFrame, precision: float = 0.995) -> DataFrame:
    """Proposals outside confirmed spans that the trees accept.

    One half of all confirmed and wrong proposals trains the trees, the other
    half calibrates: per kind, the lowest score from which on at least
    ``precision`` of them are confirmed.  Proposals described by the same
    numbers count as one weighted row.  A kind for which no score is that sure
    adds nothing, and neither do proposals of which all or none are confirmed.
    Open proposals take no part in either.
    """
    ensure_checkpoint_dir(proposals.sparkSession)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    rows = proposal_features(proposals)
    half = F.pmod(F.xxhash64("row", "start", "end", "kind"), F.lit(2)).alias("half")
    known = vectors.transform(
        rows.where("confirmed or wrong")
        .groupBy(half, "kind", F.col("confirmed").cast("double").alias("label"), *FEATURES)
        .agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint())
    training = known.where("half = 0").select("features", "label", "weight")
    if training.agg(F.countDistinct("label")).first()[0] < 2:
        return proposals.limit(0)
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=7, weightCol="weight").fit(training)
    score = F.round(vector_to_array("probability")[1], 2).alias("score")
    tally = {}
    for r in (trees.transform(known.where("half = 1")).groupBy("kind", score)
              .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).collect()):
        tally.setdefault(r["kind"], []).append((r["score"], r["right"], r["n"]))
    limit = F.lit(2.0)
    for kind, steps in tally.items():
        right = n = 0
        for at, ok, all_ in sorted(steps, reverse=True):
            right, n = right + ok, n + all_
            if n >= 20 and right >= precision * n:
                limit = F.when(F.col("kind") == kind, F.lit(at)).otherwise(limit)
    return (trees.transform(vectors.transform(rows.where("not (confirmed or wrong)")))
            .where(score >= limit).select(proposals.columns))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row, ``fixed`` and ``added`` spans of (start, end, kind).

    Offsets count code points, ends are exclusive.  NULL and empty texts have
    no spans; rows that repeat an id are kept apart.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col("text")
    around = F.transform(_spans(text, PROPOSALS, False), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        text.substr(F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24))).alias("before"),
        text.substr(s["end"] + 1, F.lit(24)).alias("after")))
    rows = (id_and_text(docs, id_col, text_col)
            .select("doc_id", F.monotonically_increasing_id().alias("row"),
                    F.transform(_spans(text, PATTERNS, True), lambda s: F.struct(
                        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("fixed"),
                    around.alias("proposals")).checkpoint())
    touching = F.exists("fixed", lambda f: (f["start"] < F.col("p.end")) & (F.col("p.start") < f["end"]))
    confirmed = F.exists("fixed", lambda f: (f["start"] == F.col("p.start")) & (f["end"] == F.col("p.end"))
                         & (f["kind"] == F.col("p.kind")))
    proposals = (rows.select("row", "fixed", F.explode("proposals").alias("p"))
                 .select("row", "p.*", touching.alias("touches"), confirmed.alias("confirmed"))
                 .withColumn("wrong", ~F.col("confirmed") & (F.col("touches") | refuted(F.col("kind"), F.col("value")))))
    added = (accepted_proposals(proposals).groupBy("row")
             .agg(F.collect_set(F.struct("start", "end", "kind")).alias("added")))
    return (rows.drop("proposals").join(added, "row", "left").drop("row")
            .withColumn("added", F.coalesce("added", F.array().cast("array<struct<start:int,end:int,kind:string>>"))))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, by start, then kind, joined by commas."""
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), _order(s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts per pattern, all spans and a digest."""
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(read_documents(spark, base_dir)).select(
        "doc_id", *map(count, KINDS), F.sha2(joined_spans(F.col("fixed")), 256).alias("base_sha256"),
        joined_spans(F.concat("fixed", "added")).alias("spans"))
