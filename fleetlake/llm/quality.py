"""Quality rules on repetition: how much of a text lies inside n-grams and lines that the text repeats.

Rolling polynomial hashes give every word n-gram of several lengths in a few numpy passes. A text is
rejected when repeated n-grams of any length, or repeated lines, cover too many of its characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.texts import table, utf8

#: Largest accepted share of word characters inside repeated n-grams, by n-gram length in words.
NGRAM_LIMITS = {5: 0.20, 8: 0.18, 13: 0.15}
#: Largest accepted share of word characters inside lines equal to an earlier line.
LINE_LIMIT = 0.20
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACES = b" \t\n\x0b\x0c\r"
_MEASURES = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("ngram_shares", pa.list_(pa.float64())), ("line_share", pa.float64()),
])


def _repeated(hashes: np.ndarray, length: int, n_words: int) -> np.ndarray | None:
    """Which words lie in an n-gram that occurs more than once; None if no n-gram does."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return None
    at = np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)
    starts = np.flatnonzero(twice[at] == hashes)
    edges = np.zeros(n_words + 1, np.int64)
    edges[starts] += 1
    edges[starts + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def _code_points(text: bytes) -> int:
    return len(text) if text.isascii() else len(text.decode())


def repetition(text: bytes, lengths: tuple[int, ...]) -> dict:
    """Repetition measures of one whole text. Words are separated by ASCII white space."""
    words = text.split()
    n_words = len(words)
    word_chars = _code_points(text) - sum(text.count(c) for c in _SPACES)
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    distinct = set(lines)
    line_chars = 0
    if len(distinct) < len(lines):
        seen: set[bytes] = set()
        for line in lines:
            if line in seen:
                line_chars += _code_points(b"".join(line.split()))
            seen.add(line)
    repeats, shares, chars = 0, [], None
    rolling = grams = np.fromiter(map(hash, words), np.int64, n_words).view(np.uint64)
    for length in range(2, max(lengths) + 1):
        if length > n_words:
            break
        grams = grams[:-1] * _BASE + rolling[length - 1 :]
        if length in lengths and (inside := _repeated(grams, length, n_words)) is not None:
            if chars is None:
                chars = np.fromiter(map(_code_points, words), np.int64, n_words)
            shares.append((length, float(chars[inside].sum() / word_chars)))
            if length == 5:
                repeats = int(inside.sum())
    covered = dict(shares)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sum(text.count(c) for c in b"#*$%&|<>"),
        "n_dup_lines": len(lines) - len(distinct),
        "n_repeat_words": repeats,
        "ngram_shares": [covered.get(length, 0.0) for length in lengths],
        "line_share": line_chars / word_chars if word_chars else 0.0,
    }


def with_quality(
    docs: DataFrame, text: str = "text", ngram_limits: dict[int, float] = NGRAM_LIMITS, line_limit: float = LINE_LIMIT
) -> DataFrame:
    """``docs`` with a ``quality`` struct: the measures, ``base_failed`` and ``kept``.

    Every row returns, repeated rows included. A NULL or empty text has no words and fails. Other columns
    pass through, also NULL ones; an existing ``quality`` column is replaced.
    """
    lengths = tuple(sorted({5, *ngram_limits}))
    limits = [ngram_limits.get(length, 1.0) for length in lengths]

    @F.arrow_udf("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
                 "ngram_shares:array<double>,line_share:double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([repetition(t, lengths) for t in utf8(batch)], type=_MEASURES)

    q = F.col("quality")
    failed = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > MAX_REPEAT_PERCENT * q.n_words)
    within = q.line_share <= F.lit(line_limit)
    for i, limit in enumerate(limits):
        within &= q.ngram_shares[i] <= F.lit(limit)
    measured = docs.withColumn("quality", measure.asNondeterministic()(F.col(text)))
    return measured.withColumn("quality", q.withField("base_failed", failed).withField("kept", ~failed & within))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their own columns."""
    return with_quality(docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))).filter("quality.kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    q = "quality."
    return with_quality(docs).select("doc_id", *[
        q + c for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                        "ngram_shares", "line_share")])
