"""SentencePiece ids of whole texts, and texts from ids, by a table of marked words.

SentencePiece writes white space as a mark in front of the word that follows.
In many vocabularies no piece reaches across such a mark, so a text's ids are
the ids of its marked words in a row.  Each worker keeps a table of the marked
words that it has met, segments a new one once, and joins the ids by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from procurelake.llm.documents import id_and_text, read_documents, worker_memory

MARK = "▁"                  # how SentencePiece writes a space
TABLE_BYTES = 128 << 20          # about what the table of a worker may take
GROUP = 1 << 20                  # characters whose words are looked up at once
_marked_word = re.compile(" +[^ ]*")
_word_end = re.compile("[^ ] ")


def marked_slices(texts: list[str]) -> Iterator[list[tuple[int, str]]]:
    """(row, text with its first mark) in groups of about ``GROUP`` characters.

    A longer text is cut after a word, so its parts have the words of the whole.
    """
    group, held = [], 0
    for row, text in enumerate(texts):
        if not text:
            continue
        text, start = " " + text.replace(MARK, " "), 0
        while start < len(text):
            cut = _word_end.search(text, start + GROUP) if len(text) - start > GROUP else None
            end = cut.start() + 1 if cut else len(text)
            group.append((row, text[start:end]))
            held += end - start
            start = end
            if held >= GROUP:
                yield group
                group, held = [], 0
    if group:
        yield group


class PieceCodec:
    """Encodes and decodes exactly as the library does for one model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self._model = model = SentencePieceProcessor(model_file=path)
        # A mark alone; the library gives no ids for an empty text.
        self._mark = {" ": np.array(model.encode("a ")[len(model.encode("a")):], np.int32).tobytes()}
        self._table, self._held = dict(self._mark), 0
        odd = ["", " ", "a", " a  b c ", "a\n b　c\t d"]
        self.by_word = not any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size())
                               ) and [i.tolist() for i in self._join(odd)] == model.encode(odd)

    def _learn(self, words: set[str]) -> None:
        """Segment the words that the table lacks; a full table starts anew."""
        new = list(words.difference(self._table))
        size = sum(map(len, new)) * 4 + len(new) * 200
        if self._held + size > TABLE_BYTES:
            self._table, self._held = dict(self._mark), 0
            new = list(words.difference(self._table))
        self._held += size
        ids = self._model.encode([w[1:] for w in new], num_threads=1)
        packed = np.fromiter((i for word in ids for i in word), np.int32).tobytes()
        ends = np.cumsum([0, *map(len, ids)]) * 4
        self._table.update(zip(new, [packed[a:b] for a, b in pairwise(ends.tolist())]))

    def _join(self, texts: list[str]) -> list[np.ndarray]:
        parts: list[list[bytes]] = [[] for _ in texts]
        for group in marked_slices(texts):
            words = [_marked_word.findall(part) for _, part in group]
            self._learn(set().union(*words))
            for (row, _), found in zip(group, words):
                parts[row].append(b"".join(map(self._table.__getitem__, found)))
        return [np.frombuffer(b"".join(p), np.int32) for p in parts]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.by_word:
            return self._join(texts)
        return [np.array(ids, np.int32) for ids in self._model.encode(texts, num_threads=1)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self._model.decode(ids, num_threads=1) if ids else []


def codec(path: str) -> PieceCodec:
    """The codec of a model file, loaded once per Python worker."""
    return worker_memory(f"pieces {path}", lambda: PieceCodec(path))


def small_slices(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in groups of about ``most`` by ``sizes``; a larger row ends its group."""
    before = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    group = np.concatenate([[0], before[:-1]]) // most
    starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every whole text, without begin or end ids: doc_id, ids.

    One row per input row, repeated and NULL ids included; a NULL or empty
    text has no ids.  A worker holds a few million characters at a time, or
    one text where that is longer.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = codec(model_path)
        for batch in batches:
            for part in small_slices(batch, pc.binary_length(batch.column(1)), 4 << 20):
                ids = model.encode(part.column(1).to_pylist())
                ends = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))],
                    ["doc_id", "ids"])

    texts = id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_pieces(rows: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``rows`` with the text of their ids added as ``text_col``; NULL ids give NULL."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = codec(model_path)
        for batch in batches:
            at = batch.schema.get_field_index(ids_col)
            for part in small_slices(batch, pc.list_value_length(batch.column(at)), 1 << 20):
                ids = part.column(at).to_pylist()
                texts = iter(model.decode([i for i in ids if i is not None]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([None if i is None else next(texts) for i in ids], pa.string())],
                    [*part.schema.names, text_col])

    others = rows.drop(text_col)
    return others.mapInArrow(decode, StructType([*others.schema.fields, StructField(text_col, StringType())]))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of all documents' ids and of the texts that the ids give back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = decode_pieces(encode_pieces(read_documents(spark, base_dir), path), path)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
