"""Importance resampling: draw the documents whose word sequences look most like a target text collection.

Every run of one to three words is a feature, hashed to one of a fixed number of buckets by its CRC-32. How much more often
the target has a bucket than the corpus has is the bucket's gain. A document's weight is the sum over its features, and
Gumbel noise on the weight turns "take the highest" into a draw without replacement.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, pairwise
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.texts import stored, table, utf8
from fleetlake.operators.ordering import positions

BUCKETS = 10_000
#: Longest run of words that counts as a feature.
RUN_WORDS = 3
#: A document needs this many words to be drawn.
MIN_WORDS = 20
#: Bytes of text that are cut into words at once, and words whose features are hashed at once. A longer text is still whole.
TEXT_BYTES, BLOCK_WORDS = 1 << 22, 1 << 17
#: Features of more bytes are hashed one by one: few share their length.
LONG_FEATURE = 128

#: Bytes of words (ASCII letters and digits, and all bytes of other characters) with A-Z in lower case; others become a space.
_WORD_BYTE = np.array([b + 32 * (65 <= b <= 90) if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def _crc_steps() -> np.ndarray:
    """What each byte value does to a CRC-32."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1).astype(np.uint32)
    return steps


_STEPS = _crc_steps()


def checksums(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each slice of ``text``.

    Slices of equal length form the rows of a matrix, and all their checksums advance together, a column of bytes at a time.
    """
    found, lengths = np.empty(len(starts), np.uint32), ends - starts
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for rows in (order[a:b] for a, b in pairwise(cuts)):
        length = int(lengths[rows[0]])
        if length > LONG_FEATURE:
            found[rows] = [crc32(text[s : s + length]) for s in starts[rows]]
            continue
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, length)[starts[rows]].T):
            crc = _STEPS[(crc ^ column) & 0xFF] ^ crc >> np.uint32(8)
        found[rows] = ~crc
    return found


def _groups(column: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in runs of about TEXT_BYTES, each with the place of its first text."""
    first, size = 0, 0
    for i, text in enumerate(column):
        if size and size + len(text) > TEXT_BYTES:
            yield first, column[first:i]
            first, size = i, 0
        size += len(text)
    yield first, column[first:]


def feature_buckets(column: list[bytes], buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(number of the text, bucket) of every feature of every text, in blocks of bounded size."""
    for first, group in _groups(column):
        text = _WORD_BYTE[np.frombuffer(b" ".join([*group, b""]), np.uint8)]
        in_word = np.concatenate([[False], text != 32])
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])  # a space ends the last text, so edges come in pairs
        lengths = edges[1::2] - edges[::2]
        owner = first + np.searchsorted(np.cumsum([len(t) + 1 for t in group]), edges[::2], side="right")
        text = text[in_word[1:] | in_word[:-1]]  # each word and one space
        starts = np.cumsum(lengths + 1) - lengths - 1
        for a in range(0, len(starts), BLOCK_WORDS):
            seen = slice(a, a + BLOCK_WORDS + RUN_WORDS - 1)
            yield from _block(text, starts[seen], lengths[seen], owner[seen], buckets)


def _block(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, owner: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features that begin in a block's first BLOCK_WORDS words; each distinct one is hashed once."""
    if not len(starts):
        return
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    words = text[starts[0] : starts[-1] + lengths[-1]].tobytes().split(b" ")
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    runs = ids
    for more in range(RUN_WORDS):
        if more:  # the run before, and one word after it
            runs = runs[:-1] * len(number) + ids[more:]
        n = min(len(runs), BLOCK_WORDS)
        own = np.flatnonzero(owner[:n] == owner[more : more + n])
        runs, distinct = pd.factorize(runs)
        example = np.full(len(distinct), -1)  # where each distinct run stands; runs over two texts stand nowhere
        example[runs[own]] = own
        at = example[example >= 0]
        bucket = np.zeros(len(distinct), np.int64)
        bucket[example >= 0] = checksums(text, starts[at], starts[at + more] + lengths[at + more]) % buckets
        yield owner[own], bucket[runs[own]]


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task reports one number a bucket."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, bucket in feature_buckets(utf8(batch.column(0)), buckets):
                total += np.bincount(bucket, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array(total)], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select(F.col(f"`{text}`")).mapInArrow(report, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of target to corpus frequency of each bucket, with one added to every count, rounded down."""
    size = len(corpus)
    ratio = ((target + 1.0) * (corpus.sum() + size)) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def with_weight(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``n_features`` and ``weight`` (the gains of all its features together) of every whole text; NULL has none.

    Columns of these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    @F.arrow_udf("struct<n_features:bigint,weight:bigint>")
    def weigh(column: pa.Array) -> pa.Array:
        n, weight = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
        for owner, bucket in feature_buckets(utf8(column), len(gains)):
            n += np.bincount(owner, minlength=len(n))
            weight += np.bincount(owner, sent.value[bucket], len(n)).astype(np.int64)  # whole numbers, exact in doubles
        return pa.StructArray.from_arrays([pa.array(n), pa.array(weight)], names=["n_features", "weight"])

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_features", "weight")]
    return docs.select(*rest, weigh.asNondeterministic()(F.col(f"`{text}`")).alias("_weighed")).select(*rest, "_weighed.*")


def gumbel_noise(key: str, seed: int) -> Column:
    """A thousand times standard Gumbel noise, rounded down; the same for a key and seed on every run."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(f"`{key}`").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 5, seed: int = 42) -> DataFrame:
    """Every row's ``key``, ``n_features``, ``weight``, ``score`` and, for those drawn, ``rank`` from 1 by falling score.

    ``percent`` in a hundred of the rows with at least MIN_WORDS words are drawn, rounded down; ties go to the smaller key.
    A text that is NULL has no features. If ``target`` is empty, the draw prefers what is rare in the corpus. An
    empty table gives no rows. A NULL key has no noise, so its score is NULL and it is never drawn.
    """
    docs = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target, text))
    scored = stored(with_weight(docs, gains).drop("text").withColumn("score", F.col("weight") + gumbel_noise("key", seed)), "weights")
    able = scored.where((F.col("n_features") >= 3 * MIN_WORDS - 3) & F.col("score").isNotNull())  # n words have 3n - 3 features
    drawn = percent * able.count() // 100
    ranked = positions(able.select("key", (-F.col("score")).alias("low")), ["low", "key"], name="rank")
    ranked = ranked.where(F.col("rank") <= drawn).select("key", "rank")
    return scored.join(ranked, "key", "left").select(F.col("key").alias(key), "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts, and the scores of all."""
    return resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
