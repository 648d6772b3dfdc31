"""Find secrets in text: fixed patterns, and a conditional random field beside them.

The patterns (assignments to password-like names, access keys, long hex
strings) always count.  A linear-chain conditional random field learns from
them what a secret and its surroundings look like, and tags further tokens as
secret begin, inside or outside.  Its features are a token's shape, the words
around it and what the whole text looks like; Viterbi finds the best tags.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.documents import id_and_text, read_documents

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")
SPAN = "array<struct<kind:string,start:int,end:int>>"

OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = 1 << 14
CONTEXT = 48                     # characters read on each side of a candidate word
_TOKEN = re.compile(r"[^\W_]+(?:[+/_.-]+[^\W_]+)*|[^\w\s]|_+")
_DIGIT = re.compile(r"[0-9]")
_BREAK = re.compile(r"\s")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that the fixed patterns find, ordered by start, then kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def candidate_windows(text: str) -> list[tuple[int, int]]:
    """Stretches of text around words that hold a digit.

    Tokens elsewhere are outside by definition, and a tag "outside" parts the
    chain, so decoding these stretches alone gives the best tags of the text.
    """
    windows: list[tuple[int, int]] = []
    hit = _DIGIT.search(text)
    while hit:
        stop = _BREAK.search(text, hit.end())
        end = stop.start() if stop else len(text)
        low, high = max(0, hit.start() - CONTEXT), min(len(text), end + CONTEXT)
        if windows and low <= windows[-1][1]:
            windows[-1] = (windows[-1][0], high)
        else:
            windows.append((low, high))
        hit = _DIGIT.search(text, end)
    return windows


def _shape(token: str) -> list[str]:
    letters = re.sub(r"[0-9]", "9", re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", token)))
    short = re.sub(r"(.)\1+", r"\1", letters)
    counts = np.unique(list(token), return_counts=True)[1] / len(token)
    spread = -float((counts * np.log2(counts)).sum())
    kind = ("digits" if token.isdigit() else "hex" if re.fullmatch("[0-9a-f]+", token)
            else "upper" if re.fullmatch("[A-Z0-9]+", token) else "mixed" if re.search("[0-9]", token)
            else "word" if token.isalpha() else "mark")
    size = min(int(2 * math.log2(len(token))), 14)
    return [f"short={short[:6]}", f"kind={kind}", f"size={size}", f"kind={kind},size={size}",
            f"spread={int(2 * spread)}", f"head={token[:4]}"]


def text_features(length: int, assigns: int) -> list[str]:
    """What a whole text looks like, from its length and its number of equals signs."""
    return [f"length={int(math.log2(length + 1))}", f"assigns={min(assigns, 3)}"]


def window_features(text: str, window: tuple[int, int],
                    whole: list[str]) -> tuple[list, np.ndarray, np.ndarray]:
    """Tokens of a window, their hashed features, and which may be secret."""
    tokens = [(m[0], m.start(), m.end()) for m in _TOKEN.finditer(text, *window)]
    words = ["<", "<", *(t[0].lower() for t in tokens), ">", ">"]
    rows = []
    for i, (token, _, _) in enumerate(tokens):
        names = _shape(token) + whole + [f"before={words[i + 1]}", f"two before={words[i]}",
                                         f"after={words[i + 3]}", "any"]
        rows.append([zlib.crc32(n.encode("utf-8", "replace")) % FEATURES for n in names])
    able = np.array([len(t) >= 8 and bool(_DIGIT.search(t)) for t, _, _ in tokens], bool)
    return tokens, np.array(rows, np.int32).reshape(len(tokens), -1), able


def _emissions(weights: np.ndarray, features: np.ndarray, able: np.ndarray) -> np.ndarray:
    scores = weights[features].sum(axis=-2)
    scores[..., 1:][~able] = -1e9
    return scores


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train_tagger(sequences: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
                 steps: int = 60, rate: float = 0.3, shrink: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature and transition weights by maximum likelihood.

    ``sequences`` holds (features, able, tags) per window.  Expected counts
    come from the forward-backward recursions over all windows at once.
    """
    weights, moves = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = -1e9              # inside needs a begin before it
    if not sequences:
        return weights, moves
    n, longest = len(sequences), max(len(s[0]) for s in sequences)
    width = sequences[0][0].shape[1]
    feats = np.zeros((n, longest, width), np.int32)
    able, tags = np.zeros((n, longest), bool), np.zeros((n, longest), np.int64)
    real = np.zeros((n, longest), bool)
    for i, (f, a, t) in enumerate(sequences):
        feats[i, :len(f)], able[i, :len(f)], tags[i, :len(f)], real[i, :len(f)] = f, a, t, True
    truth = np.eye(3)[tags] * real[..., None]
    true_moves = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    seen_w, seen_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    at = feats[real].ravel()
    for _ in range(steps):
        e = _emissions(weights, feats, able)
        forward, backward = np.empty_like(e), np.zeros_like(e)
        forward[:, 0] = e[:, 0]
        forward[:, 0, INSIDE] = -1e9
        for t in range(1, longest):
            forward[:, t] = e[:, t] + _log_sum(forward[:, t - 1, :, None] + moves, 1)
        for t in range(longest - 2, -1, -1):
            backward[:, t] = _log_sum(moves + (e[:, t + 1] + backward[:, t + 1])[:, None], 2)
        total = _log_sum(forward[:, -1], 1)[:, None, None]
        marginal = np.exp(forward + backward - total) * real[..., None]
        pairs = np.exp(forward[:, :-1, :, None] + moves + (e + backward)[:, 1:, None]
                       - total[..., None]) * real[:, 1:, None, None]
        gap = np.repeat((truth - marginal)[real], width, axis=0)
        slope = np.stack([np.bincount(at, gap[:, k], FEATURES) for k in range(3)], 1) / n - shrink * weights
        slope_m = (true_moves - pairs.sum(axis=(0, 1))) / n
        slope_m[OUTSIDE, INSIDE] = 0
        seen_w += slope ** 2
        seen_m += slope_m ** 2
        weights += rate * slope / np.sqrt(seen_w)
        moves += rate * slope_m / np.sqrt(seen_m)
    return weights, moves


def best_tags(emissions: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Viterbi: the most likely tags of one window."""
    score, back = emissions[0].copy(), np.zeros(emissions.shape, np.int8)
    score[INSIDE] = -1e9
    for t in range(1, len(emissions)):
        ways = score[:, None] + moves
        back[t] = ways.argmax(axis=0)
        score = ways.max(axis=0) + emissions[t]
    tags = np.empty(len(emissions), np.int8)
    tags[-1] = score.argmax()
    for t in range(len(emissions) - 1, 0, -1):
        tags[t - 1] = back[t, tags[t]]
    return tags


def _labelled_windows(text: str, whole: list[str] | None = None) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Training windows of a text, or of a snippet of the text that ``whole`` describes."""
    whole = whole or text_features(len(text), text.count("="))
    secret = [(ASSIGN.match(text, s).start(2), e) if kind == "assign" else (s, e)
              for kind, s, e in pattern_spans(text)]
    out = []
    for window in candidate_windows(text):
        tokens, features, able = window_features(text, window, whole)
        tags, last = np.zeros(len(tokens), np.int64), None
        for i, (_, start, end) in enumerate(tokens):
            inside = next((s for s in secret if s[0] <= start and end <= s[1]), None)
            if inside and able[i]:
                tags[i] = INSIDE if inside == last else BEGIN
                last = inside
            else:
                last = None
        if able.any() and len(tokens) <= 64:
            out.append((features, able, tags))
    return out


def learn_secrets(docs: DataFrame, texts: int = 4_000, id_col: str = "doc_id",
                  text_col: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Train the tagger on at most about ``texts`` texts that hold a digit.

    The texts are chosen by a hash of their ids, out of 25 times as many, and
    labelled by the fixed patterns; half of them contain one of the patterns' marks, so the rare
    secrets are learned too.  Only stretches around digits are used, with the
    length and equals signs of their whole text.
    """
    rows = id_and_text(docs, id_col, text_col)
    share = 25 * texts / max(rows.count(), 1)
    marked = F.col("text").rlike("(?i)(password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}")
    dice = F.xxhash64("doc_id")
    found = (rows.where(F.pmod(dice, F.lit(1_000_003)) < share * 1_000_003)
             .where(F.col("text").rlike("[0-9]"))
             .select(marked.alias("marked"), dice.alias("dice"), "text"))
    near = F.expr("regexp_extract_all(text, '.{0,100}[0-9][^ \\n]*.{0,60}', 0)")
    assigns = F.length("text") - F.length(F.translate("text", "=", ""))
    chosen = [r for flag in (True, False) for r in
              found.where(F.col("marked") == flag).orderBy("dice", "text").limit(texts // 2)
              .select(near.alias("near"), F.length("text").alias("length"), assigns.alias("assigns")).collect()]
    return train_tagger([w for r in chosen for near in r["near"][:8]
                         for w in _labelled_windows(near, text_features(r["length"], r["assigns"]))])


def tagged_spans(text: str, model: tuple[np.ndarray, np.ndarray]) -> list[tuple[str, int, int]]:
    """Spans that the random field tags as secret."""
    weights, moves = model
    whole = text_features(len(text), text.count("="))
    spans: list[tuple[str, int, int]] = []
    for window in candidate_windows(text):
        tokens, features, able = window_features(text, window, whole)
        if not able.any():
            continue
        for (_, start, end), tag in zip(tokens, best_tags(_emissions(weights, features, able), moves)):
            if tag == BEGIN:
                spans.append(("tagged", start, end))
            elif tag == INSIDE:
                spans[-1] = ("tagged", spans[-1][1], end)
    return spans


def find_secrets(text: str | None, model: tuple[np.ndarray, np.ndarray]) -> list[tuple[str, int, int]]:
    """All spans of a text: the patterns' and, where they found none, the tagger's."""
    text = text or ""
    spans = pattern_spans(text)
    extra = [t for t in tagged_spans(text, model)
             if not any(t[1] < end and start < t[2] for _, start, end in spans)]
    return sorted(spans + extra, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets_column(spark: SparkSession, model: tuple[np.ndarray, np.ndarray], text: Column) -> Column:
    """An array of (kind, start, end) per text, in code points, end exclusive.

    NULL and empty texts give an empty array.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf(SPAN)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, sent.value)]
                          for t in texts], dtype=object)

    return scan(text)


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mark``; texts without spans stay."""
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    done = F.aggregate(
        spans, begin,
        lambda a, s: F.struct(
            F.when(s["start"] < a["at"], a["text"]).otherwise(
                F.concat(a["text"], text.substr(a["at"] + 1, s["start"] - a["at"]), F.lit(mark))).alias("text"),
            F.greatest(a["at"], s["end"]).alias("at")))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(done["text"], text.substr(done["at"] + 1, F.length(text))))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, all spans and a digest."""
    docs = read_documents(spark, base_dir)
    model = learn_secrets(docs)
    spans = F.col("found")
    fixed = F.filter(spans, lambda s: s["kind"] != "tagged")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (docs.select("doc_id", secrets_column(spark, model, F.col("text")).alias("found"))
            .select("doc_id", *map(count, KINDS[:3]), F.sha2(joined_spans(fixed), 256).alias("base_sha256"),
                    joined_spans(spans).alias("spans")))
