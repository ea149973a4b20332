"""Near-duplicate documents by SimHash, found through the anchors of a covering code.

A fingerprint has 64 bits. Cut into parts so that two linked fingerprints differ in at most one bit of some part.
On each part, the words of a perfect Hamming code (bits beyond its length stand as they are) are anchors: every value
has an anchor within one bit. A fingerprint is sent to all anchors within two bits (covering radius plus threshold)
that can be a neighbour's own anchor, about 17 of 2^27 a part, so linked fingerprints always meet at one.
Fingerprints are compared anchor by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.components import components
from fleetlake.llm.texts import stored, table, utf8

#: Fingerprints compared in one group. Anchors that hold more are cut into blocks, and every pair of blocks is compared.
BLOCK = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of one whole text over its word shingles (XXH64, seed 42), A-Z lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[:n].tolist(), last.tolist(), strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        ones += np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with a ``fingerprint`` long. A NULL, empty or blank text has fingerprint 0."""

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(t, shingle_words) for t in utf8(batch)], pa.int64())

    return docs.withColumn("fingerprint", simhash.asNondeterministic()(F.col(text)))


def _own_anchor(values: np.ndarray, code_bits: int) -> np.ndarray:
    """The nearest word of the Hamming code on the lowest ``code_bits`` bits; higher bits stand as they are."""
    syndrome = np.zeros(values.shape, np.uint64)
    for row in range(code_bits.bit_length()):
        mask = sum(1 << i for i in range(code_bits) if (i + 1) >> row & 1)
        syndrome |= (np.bitwise_count(values & np.uint64(mask)) & 1).astype(np.uint64) << np.uint64(row)
    flip = np.where(syndrome > 0, np.uint64(1) << (np.maximum(syndrome, 1) - np.uint64(1)), np.uint64(0))
    return values ^ flip


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of the fingerprint, part, anchor) for every anchor that a fingerprint is sent to."""
    parts = max_bits // 2 + 1
    rows, numbers, found = [], [], []
    for part in range(parts):
        low, high = 64 * part // parts, 64 * (part + 1) // parts
        width = high - low
        values = prints >> np.uint64(low) & np.uint64((1 << width) - 1)
        code_bits = (1 << ((width + 1).bit_length() - 1)) - 1
        near = np.stack([values, *(values ^ np.uint64(1 << i) for i in range(width if max_bits else 0))], axis=1)
        near = np.sort(_own_anchor(near, code_bits), axis=1)
        first = np.ones(near.shape, bool)
        first[:, 1:] = near[:, 1:] != near[:, :-1]
        at, _ = np.nonzero(first)
        rows.append(at)
        numbers.append(np.full(len(at), part, np.int32))
        found.append(near[first])
    return np.concatenate(rows), np.concatenate(numbers), np.concatenate(found)


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (each row's smallest linked row so far) after linking rows a and b."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def links_within(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint links inside each group, as stars. ``groups`` is ordered; rows of a group are compared in full.

    A cluster of n fingerprints gives n - 1 links, not all its pairs.
    """
    n = len(prints)
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    ends = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
    root, at, step = np.arange(n), np.arange(n), 1
    while len(at := at[at + step < ends[at]]):
        close = np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits
        if close.any():
            root = _merge(root, at[close], at[close] + step)
        step += 1
    tied = np.flatnonzero(root != np.arange(n))
    return prints[tied], prints[root[tied]]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) links that connect all of ``prints`` (distinct ``fingerprint``) that differ in at most ``max_bits`` bits."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            at, part, anchor = anchors(values.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(anchor.view(np.int64)), pa.array(values[at])], names=["part", "anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            groups, values = (np.concatenate([r.column(c).to_numpy(zero_copy_only=False) for r in rows]) for c in (0, 1))
            a, b = links_within(groups, values.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        rows = 0
        for batch in batches:
            groups = batch.column(0).to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if cut and rows >= 50_000:  # the last group may go on in the next batch
                yield links([*held, batch.slice(0, cut)])
                held, rows, batch = [], 0, batch.slice(cut)
            held.append(batch)
            rows += batch.num_rows
        if held:
            yield links(held)

    placed = prints.select("fingerprint").mapInArrow(place, "part int, anchor long, fingerprint long")
    crowded = placed.groupBy("part", "anchor").agg(F.count("*").alias("n")).filter(F.col("n") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (
        placed.join(crowded, ["part", "anchor"], "left")
        .withColumn("blocks", blocks)
        .select("part", "anchor", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(F.xxhash64("part", "anchor", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "fingerprint")
    )
    return dealt.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a long, b long").distinct()


def with_component(prints: DataFrame, doc_id: str = "doc_id", max_bits: int = 3) -> DataFrame:
    """Rows that have a ``fingerprint`` with ``component_id`` and ``is_first``.

    Fingerprints at ``max_bits`` or fewer differing bits are linked. ``component_id`` is the smallest ``doc_id`` a
    row reaches over links; it is NULL only if no reachable row has an id. ``is_first`` marks one row a component, the one
    to keep: the smallest id (NULL last), and one of the rows that share it. Equal fingerprints are compared once.
    """
    rows = stored(prints.withColumn("_row", F.monotonically_increasing_id()), "fingerprints")
    first = F.min(F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col("_row").alias("row")))
    distinct = stored(rows.groupBy("fingerprint").agg(first.alias("first")), "distinct-fingerprints")
    roots = components(fingerprint_links(distinct, max_bits))
    linked = distinct.join(roots, distinct.fingerprint == roots.node).select("fingerprint", "root", "first")
    firsts = linked.groupBy("root").agg(F.min("first").alias("reached"))
    reached = linked.join(firsts, "root").select("fingerprint", "reached")
    classes = distinct.join(reached, "fingerprint", "left").select(
        "fingerprint", F.coalesce("reached", "first").alias("_first"))
    return rows.join(classes, "fingerprint").select(
        *prints.columns, F.col("_first.id").alias("component_id"), (F.col("_first.row") == F.col("_row")).alias("is_first"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group of near-duplicates, with the columns of ``docs``."""
    packed = with_fingerprint(docs.select(F.struct("*").alias("row"), "doc_id", "text"), shingle_words=shingle_words)
    return with_component(packed.drop("text"), max_bits=max_bits).filter("is_first").select("row.*")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    prints = with_fingerprint(table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "fingerprint")
    return with_component(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
