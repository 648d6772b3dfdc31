"""Helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.session import ship_package


_worker_memory: dict[str, Any] = {}


def worker_memory(name: str, build: Callable[[], Any]) -> Any:
    """What one operator remembers in a Python worker, made on first use.

    Spark reuses its workers, so the memory of the operator before is dropped;
    otherwise the stages of a pipeline would add theirs up.
    """
    if name not in _worker_memory:
        _worker_memory.clear()
        _worker_memory[name] = build()
    return _worker_memory[name]


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    ship_package(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text (NULL as empty), so other columns never clash."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def text_batches(texts: pa.Array, size: int = 1 << 20) -> Iterator[list[tuple[int, str]]]:
    """(row, text) pairs in groups of about ``size`` characters.

    A text longer than ``size`` is cut before a space, so one very long
    document neither fills the memory nor breaks a word; its parts carry the
    same row number and come in order.
    """
    group, held = [], 0
    for row, value in enumerate(texts):
        text = value.as_py() or ""
        start = 0
        while True:
            end = text.find(" ", start + size) if len(text) - start > size else -1
            part = text[start:] if end < 0 else text[start:end]
            group.append((row, part))
            held += len(part)
            if held >= size:
                yield group
                group, held = [], 0
            if end < 0:
                break
            start = end
    if group:
        yield group
