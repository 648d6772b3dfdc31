"""Token counts of whole texts, from a public tokenizer's vocabulary file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.documents import id_and_text, read_documents, text_batches, worker_memory

# About what the words that a Python worker remembers may take.
REMEMBERED_BYTES = 128 << 20


class TextEncoder:
    """Token ids of texts, as 32-bit numbers in the machine's (little-endian) order.

    Many tokenizers drop white space and never join tokens across it.  For
    those a text's ids are the ids of its words in a row, so each different
    word is encoded once, in batches, and then looked up.  For any other
    tokenizer the texts themselves are encoded.

    Where the tokenizer also ignores case and parts letters from the
    punctuation after them, "Word," is looked up as "word" and ",".
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        a, b, both, blank = self._encode(["one", "two.", "one two.", " \n "])
        self.by_word = blank == b"" and both == a + b
        self.by_letters = self.by_word and self._parts_letters()
        # A full memory becomes the older one, from which words still in use return.
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._held = 0

    def _parts_letters(self) -> bool:
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        if normalizer is None or splitter is None or normalizer.normalize_str(ascii_uppercase) != ascii_lowercase:
            return False
        # An added token such as "Mr." would be found in the word, but not in its parts.
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        if any((t.rstrip(punctuation) or "a").isalpha() for t in added):
            return False
        word, *marks = self._encode([ascii_lowercase, *punctuation])
        return (all([ascii_lowercase, m] == [part for part, _ in splitter.pre_tokenize_str(ascii_lowercase + m)]
                    for m in punctuation)
                and self._encode([ascii_lowercase + m for m in punctuation]) == [word + m for m in marks])

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _look_up(self, texts: pa.Array) -> pa.Array:
        coded = texts.dictionary_encode()
        wanted = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in wanted if w not in self._recent]
        size = 3 * sum(map(len, new)) + 180 * len(new)
        if self._held + size > REMEMBERED_BYTES // 2:
            self._older, self._recent, new = self._recent, {}, wanted
            self._held, size = 0, 3 * sum(map(len, new)) + 180 * len(new)
        self._held += size
        unknown = [w for w in new if w not in self._older]
        self._recent.update((w, self._older[w]) for w in new if w in self._older)
        if self.by_letters:
            # The model takes lower-case letters as they are, without the steps before it.
            letters = {w for w in unknown if w.isascii() and w.isalpha()}
            unknown = [w for w in unknown if w not in letters]
            tokenize = self._tokenizer.model.tokenize
            self._recent.update((w, array("I", [t.id for t in tokenize(w)]).tobytes()) for w in letters)
        self._recent.update(zip(unknown, self._encode(unknown)))
        ids = pa.array(map(self._recent.__getitem__, wanted), pa.large_binary())
        return ids.take(coded.indices)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        if not self.by_letters:
            return self._look_up(words)
        # Only words of ASCII letters are cut: elsewhere case can depend on the characters around.
        letters = pc.ascii_rtrim(words, characters=punctuation)
        cut = pc.ascii_is_alpha(letters)
        marks = pc.if_else(cut, pc.ascii_ltrim(words, characters=ascii_letters), "")
        letters = pc.if_else(cut, pc.ascii_lower(letters), words)
        return pc.binary_join_element_wise(self._look_up(letters), self._look_up(marks),
                                           pa.scalar(b"", pa.large_binary()))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts)
        # Only blanks and line ends count as breaks here: every tokenizer's
        # notion of white space includes them.
        words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        _, starts, data = self._word_ids(coded.dictionary).take(coded.indices).buffers()
        ends = np.frombuffer(starts, np.int64)[words.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[i:j]) for i, j in pairwise(ends)]


def encoder(path: str) -> TextEncoder:
    """The encoder for a vocabulary file, loaded once per Python worker."""
    return worker_memory(f"encoder {path}", lambda: TextEncoder(path))


def encoded_parts(texts: pa.Array, path: str) -> Iterator[tuple[int, bytes]]:
    """(row, ids) in row order; very long texts come in several parts.

    Parts are cut before a space.  That is safe for tokenizers that drop
    white space; for the others each text stays in one piece.
    """
    enc = encoder(path)
    if enc.by_word:
        for group in text_batches(texts):
            yield from zip([row for row, _ in group], enc.encode([t for _, t in group]))
    else:
        for row, text in enumerate(texts):
            yield row, enc.encode([text.as_py() or ""])[0]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    One row per input row, repeated ids and NULL ids included; a NULL text
    counts as empty (0 bytes, 0 tokens).  Only lengths leave the workers.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.zeros(batch.num_rows, np.int64)
            for row, ids in encoded_parts(batch.column(2), tokenizer_path):
                n[row] += len(ids) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n)], ["doc_id", "n_bytes", "n_tokens"])

    texts = id_and_text(docs, id_col, text_col)
    rows = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents with the lower-case word vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_documents(spark, base_dir), path)
