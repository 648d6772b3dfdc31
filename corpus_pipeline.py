"""Turn raw documents into packed training sequences, one stage after the other.

Each stage takes the documents that the one before kept.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import decontamination, language, near_duplicates, packing, secrets
from procurelake.llm.documents import read_documents
from procurelake.session import ensure_checkpoint_dir, ship_package


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or too close a call."""
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    model = language.train_language_model(docs.where(language.training_share()))
    found = docs.withColumn("_language", language.language_column(spark, model, F.col("text")))
    return (found.where((F.col("_language.lang_pred") != language.UNDETERMINED)
                        & (F.col("_language.score") >= 0.5)).drop("_language"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near duplicates, keep the document with the smallest id.

    Rows that repeat an id are one document and stay or go together.
    """
    ship_package(spark)
    classes = near_duplicates.label_near_duplicates(docs)
    return docs.join(classes.where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    ship_package(spark)
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    found = decontamination.find_benchmark_items(docs, benchmark).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    ship_package(spark)
    spans = secrets.secrets_column(spark, secrets.learn_secrets(docs), F.col("text"))
    clean = docs.withColumn("_secrets", spans).withColumn("text", secrets.redact(F.col("text"), F.col("_secrets")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length("text").cast(kind))
                                 .otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into sequences of 2,048 tokens."""
    ship_package(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_sequences(packing.token_pieces(docs, path))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is stored and read again."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
