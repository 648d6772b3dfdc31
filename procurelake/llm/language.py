"""Language identification: known words first, then shorter and shorter letters.

A word seen in training scores by its log frequency in each language.  An
unseen word falls back to its longest character n-grams that are known, then
to shorter ones.  The document gets the language with the highest total.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.documents import read_documents, worker_memory

UNDETERMINED = "und"
LONGEST_GRAM = 4
_WORD = re.compile(r"[^\W\d_]+")
# Unseen words whose scores a worker remembers.
REMEMBERED_WORDS = 400_000


@dataclass
class LanguageModel:
    """Log frequencies per language of words and of character n-grams."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray                  # one row per word or n-gram
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


def _log_frequencies(counts: pd.DataFrame, languages: list[str]) -> tuple[dict, np.ndarray]:
    """Add-one smoothed log frequencies of ``item`` in each language."""
    at = {lang: i for i, lang in enumerate(languages)}
    rows, items = pd.factorize(counts["item"])
    table = np.zeros((len(items), len(languages)))
    np.add.at(table, (rows, counts["lang"].map(at).to_numpy(int)), counts["n"].to_numpy())
    scores = np.log(table + 1) - np.log(table.sum(axis=0) + len(items) + 1)
    return {item: i for i, item in enumerate(items)}, scores


def train_language_model(labelled: DataFrame, documents_per_language: int = 3_000,
                         least: int = 3, text_col: str = "text", lang_col: str = "lang",
                         id_col: str = "doc_id") -> LanguageModel:
    """Count words and n-grams of a bounded sample of labelled documents.

    About ``documents_per_language`` documents of each language are taken, by
    a hash of their ids; rows without text or label are left out.  Words and
    n-grams seen fewer than ``least`` times are dropped.  The model's size
    depends on these parameters, not on the table.
    """
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    share = {r["lang"]: documents_per_language / r["n"] for r in
             rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy("lang").collect()}
    if not share:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    wanted = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    dice = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    words = (rows.where(dice < wanted)
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"),
                                                            F.lit(1))).alias("item"))
             .groupBy("lang", "item").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    marked = F.concat(F.lit("_"), F.col("item"), F.lit("_"))
    sizes = F.sequence(F.lit(1), F.lit(LONGEST_GRAM))
    pieces = F.flatten(F.transform(sizes, lambda k: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(marked) - k + 1, F.lit(1))),
        lambda i: F.substring(marked, i, k))))
    grams = (words.select("lang", "n", F.explode(pieces).alias("item"))
             .groupBy("lang", "item").agg(F.sum("n").alias("n")))
    languages = sorted(share)
    known, word_scores = _log_frequencies(words.where(F.col("n") >= least).toPandas(), languages)
    pieces_at, gram_scores = _log_frequencies(grams.where(F.col("n") >= least).toPandas(), languages)
    return LanguageModel(languages, known, {g: i + len(known) for g, i in pieces_at.items()},
                         np.vstack([word_scores, gram_scores]))


class _WordRows(dict):
    """Row of each word's scores; an unseen word's row is worked out once."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model = model
        self.scores = np.vstack([model.scores, np.zeros((REMEMBERED_WORDS, len(model.languages)))])
        self.used = len(model.scores)

    def __missing__(self, word: str) -> int:
        marked, grams = f"_{word}_", self.model.grams
        row = self.used
        self.used += 1
        for k in range(LONGEST_GRAM, 0, -1):
            found = [grams[g] for i in range(len(marked) - k + 1) if (g := marked[i:i + k]) in grams]
            if found:
                self.scores[row] = self.scores[found].mean(axis=0)
                break
        self[word] = row
        return row

    def room_for(self, n: int) -> bool:
        return self.used + n <= len(self.scores)


def _word_rows(model: LanguageModel, n: int) -> _WordRows:
    rows = worker_memory(f"words {model.key}", lambda: [_WordRows(model)])
    if not rows[0].room_for(n):
        rows[0] = _WordRows(model)
    return rows[0]


def predict(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The language of one text and the share of belief in it (0 to 1)."""
    words = _WORD.findall((text or "").lower())
    if not model.languages or not any(c.isalpha() for w in words for c in w):
        return UNDETERMINED, 0.0
    total = np.zeros(len(model.languages))
    for i in range(0, len(words), 100_000):
        part = words[i:i + 100_000]
        rows = _word_rows(model, len(part))
        at = [rows[w] for w in part]
        total += rows.scores[at].sum(axis=0)
    belief = np.exp(total - total.max())
    best = int(belief.argmax())
    return model.languages[best], float(belief[best] / belief.sum())


def language_column(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct column (lang_pred, score) computed from ``text`` alone.

    NULL text and text without a letter give ``und`` with score 0; so does
    every text when the model saw no labelled document.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(t, sent.value) for t in texts], columns=["lang_pred", "score"])

    return identify(text)


def training_share(id_col: str = "doc_id") -> Column:
    """True for the three quarters of the ids that models may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 != 2, F.lit(True))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of training."""
    docs = read_documents(spark, base_dir)
    model = train_language_model(docs.where(training_share()))
    return (docs.select("doc_id", (~training_share()).alias("held_out"),
                        language_column(spark, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
