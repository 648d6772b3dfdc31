"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Every text is summed up by a few statistics.  For each language and source a
minimum-covariance-determinant estimate describes the ordinary three quarters
of the documents: starting from medians and quartiles, the documents nearest
to the centre give a new centre and covariance, and so on.  A document whose
Mahalanobis distance from that centre is too large is rejected.  All of it is
column expressions and grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.documents import read_documents
from procurelake.session import ensure_checkpoint_dir

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# The transformed statistics and the least standard deviation of each.  Most
# clean texts have no symbol and no repeated line at all; without a least
# spread any text with one would count as an outlier.
SPREADS = {"log_words": 1.0, "log_word_length": 0.15, "log_symbols": 0.6,
           "log_dup_lines": 0.8, "log_repeats": 0.6}
NAMES = tuple(SPREADS)

# Of normally distributed documents, one in 10,000 lies further out: the 0.9999
# quantile of the chi-squared distribution with one degree per statistic.
CUTOFF = 25.74


def _repeated_words(keys: Column) -> Column:
    """Words inside three-word windows that occur twice or more."""
    def count(placed: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(placed, i)["k"] == x["k"], F.lit(False))
        twice = F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(
            twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    # An array of one element binds the sorted windows, so they are sorted once.
    placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
    return F.get(F.transform(F.array(placed), count), F.lit(0))


def text_statistics(docs: DataFrame, *keep: str, text_col: str = "text") -> DataFrame:
    """Counts that the rules need, per row; ``keep`` names columns to carry along.

    NULL and empty texts have zero everywhere.  Words are runs of anything
    but blanks; windows of words are compared by a 64-bit hash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(*keep, text.alias("_text"),
                       F.filter(F.split(text, SPACES), lambda w: w != "").alias("_words"))
    last = F.greatest(F.size("_words") - 2, F.lit(0))
    rows = rows.withColumns({
        "_lines": F.filter(F.split("_text", "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0),
        "_keys": F.transform(F.slice("_words", 1, last), lambda w, i: F.xxhash64(
            w, F.get(F.col("_words"), i + 1), F.get(F.col("_words"), i + 2)))})
    repeats = F.when(F.size(F.array_distinct("_keys")) < F.size("_keys"),
                     _repeated_words(F.col("_keys"))).otherwise(F.lit(0))
    return rows.select(
        *keep, F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"), F.size("_lines").alias("_n_lines"))


def _lower(i: int, j: int) -> str:
    return f"_l{i}{j}"


def _with_cholesky(params: DataFrame) -> DataFrame:
    """Lower-triangular factor of the covariance columns _c00, _c10, _c11, ..."""
    for i in range(len(NAMES)):
        for j in range(i + 1):
            rest = F.col(f"_c{i}{j}")
            for k in range(j):
                rest = rest - F.col(_lower(i, k)) * F.col(_lower(j, k))
            params = params.withColumn(_lower(i, j), F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j
                                       else rest / F.col(_lower(j, j)))
    factor = [_lower(i, j) for i in range(len(NAMES)) for j in range(i + 1)]
    return params.select("_group", *[f"_m{i}" for i in range(len(NAMES))], *factor)


def _with_distance(rows: DataFrame, params: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of every row from its group's centre."""
    out = rows.join(params, "_group", "left")
    for i, name in enumerate(NAMES):
        rest = F.col(name) - F.col(f"_m{i}")
        for j in range(i):
            rest = rest - F.col(_lower(i, j)) * F.col(f"_z{j}")
        out = out.withColumn(f"_z{i}", rest / F.col(_lower(i, i)))
    square = sum((F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(1, len(NAMES))), F.col("_z0") * F.col("_z0"))
    return out.withColumn("_distance", square).select(*rows.columns, "_distance")


def _moments(rows: DataFrame) -> DataFrame:
    """Centre and covariance per group, with the least spreads added in."""
    n = range(len(NAMES))
    x = [F.col(name) for name in NAMES]
    means = [F.avg(x[i]).alias(f"_m{i}") for i in n]
    pairs = [F.covar_pop(x[i], x[j]).alias(f"_c{i}{j}") for i in n for j in range(i + 1)]
    out = rows.groupBy("_group").agg(*means, *pairs)
    return out.withColumns({f"_c{i}{i}": F.col(f"_c{i}{i}") + F.lit(SPREADS[NAMES[i]] ** 2) for i in n})


def robust_distances(rows: DataFrame, steps: int = 4, ordinary: float = 0.75) -> DataFrame:
    """Add ``_distance``: how far each row lies from the ordinary rows of its group.

    ``rows`` has ``_group`` and the transformed statistics.  Each step keeps
    the ``ordinary`` share of a group that lies nearest and estimates anew,
    which never increases the covariance's determinant.  Distances are scaled
    so that a group's median is that of a normal distribution.
    """
    n = range(len(NAMES))
    quarters = rows.groupBy("_group").agg(*[
        F.percentile_approx(name, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)).alias(name)
        for name in NAMES])
    start = quarters.select("_group", *[F.col(NAMES[i])[1].alias(f"_m{i}") for i in n], *[
        (F.pow((F.col(NAMES[i])[2] - F.col(NAMES[i])[0]) / 1.349, F.lit(2)) + SPREADS[NAMES[i]] ** 2
         if i == j else F.lit(0.0)).alias(f"_c{i}{j}") for i in n for j in range(i + 1)])
    params = _with_cholesky(start).checkpoint()
    for _ in range(steps):
        near = _with_distance(rows, params)
        limits = near.groupBy("_group").agg(
            F.percentile_approx("_distance", F.lit(ordinary), F.lit(1000)).alias("_limit"))
        params = _with_cholesky(_moments(near.join(limits, "_group").where("_distance <= _limit"))).checkpoint()
    near = _with_distance(rows, params)
    middle = near.groupBy("_group").agg(F.percentile_approx("_distance", F.lit(0.5), F.lit(1000)).alias("_middle"))
    normal = len(NAMES) * (1 - 2 / (9 * len(NAMES))) ** 3     # median of chi-squared
    scale = F.greatest(F.col("_middle") / normal, F.lit(1.0))
    return near.join(middle, "_group").withColumn("_distance", F.col("_distance") / scale).drop("_middle")


def judge_quality(docs: DataFrame, cutoff: float = CUTOFF, least_group: int = 100, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Statistics of every document, whether it fails the fixed limits, and a verdict.

    Fixed limits: at least 50 words, and at most half of the words in repeated
    three-word windows.  What passes is compared with its language and source;
    groups of fewer than ``least_group`` documents are pooled over sources,
    then over languages, NULL being a value like any other.  A pool that stays
    smaller rejects nothing.  One row per input row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    renamed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                          F.col(lang_col).alias("_lang"), F.col(source_col).alias("_source"))
    words = F.greatest(F.col("n_words"), F.lit(1))
    rows = text_statistics(renamed, "doc_id", "_lang", "_source").withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "log_words": F.log(words.cast("double")),
        "log_word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "log_symbols": F.log(F.col("n_symbols") / words + 0.01),
        "log_dup_lines": F.log(F.col("n_dup_lines") / F.greatest(F.col("_n_lines"), F.lit(1)) + 0.05),
        "log_repeats": F.log(F.col("n_repeat_words") / words + 0.05)}).drop("_n_lines").checkpoint()

    passed = rows.where(~F.col("base_failed"))
    sizes = passed.groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("_n"))
    pools = (sizes.where(F.col("_n") < least_group).groupBy(F.col("_lang").alias("_pool_lang"))
             .agg(F.sum("_n").alias("_pooled")))
    groups = (sizes.join(pools, F.col("_lang").eqNullSafe(F.col("_pool_lang")), "left")
              .select(F.col("_lang").alias("_g_lang"), F.col("_source").alias("_g_source"),
                      F.when(F.col("_n") >= least_group, F.to_json(F.struct("_lang", "_source")))
                      .when(F.col("_pooled") >= least_group, F.to_json(F.struct("_lang")))
                      .otherwise(F.lit("all")).alias("_group"))).checkpoint()
    grouped = passed.join(groups, F.col("_lang").eqNullSafe(F.col("_g_lang"))
                          & F.col("_source").eqNullSafe(F.col("_g_source"))).drop("_g_lang", "_g_source")
    rest = grouped.where("_group = 'all'").limit(least_group).count()
    judged = robust_distances(grouped).withColumn(
        "kept", (F.col("_distance") <= cutoff) | ((F.col("_group") == "all") & F.lit(rest < least_group)))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return (judged.select(*columns, "kept")
            .unionByName(rows.where("base_failed").select(*columns, F.lit(False).alias("kept"))))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge_quality(read_documents(spark, base_dir))
