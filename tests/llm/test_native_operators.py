"""Hilbert-curve shards and chat text: properties of the curve, and exact round trips."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from fleetlake.llm import chat, hilbert

#: Made-up turns whose texts and roles imitate the template's marks and escapes.
TURNS = [
    (1, 0, "system", "be <|end|>\n kind"), (1, 1, "user", "a"), (1, 2, "user", "b<"), (1, 3, "assistant", "&lt;| <|and|> &amp; \\"), (1, 4, "assistant", "|>"),
    (1, 5, "user", None), (2, 1, "assistant", "later"), (2, 0, "as|>s", "<|assistant|>"), (2, None, None, "first"), (3, 0, "user", ""), (3, 0, "user", ""),
    (None, 7, "assistant", "x\n"),
]


def test_curve_visits_every_cell_in_single_steps(spark):
    for axes, bits in ((2, 3), (3, 2)):
        cells = list(itertools.product(range(2**bits), repeat=axes))
        names = [f"c{i}" for i in range(axes)]
        rows = spark.createDataFrame(cells, names).withColumn("at", hilbert.hilbert_index([F.col(n) for n in names], bits)).orderBy("at").collect()
        assert [r["at"] for r in rows] == list(range(len(cells)))
        assert all(sum(abs(a[n] - b[n]) for n in names) == 1 for a, b in itertools.pairwise(rows))


def test_shards_are_even_and_prunable(spark, sf, tmp_path):
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "source", "lang", F.length("text").alias("size"))
    copies = docs.limit(1).crossJoin(spark.range(400)).drop("id")  # one row many times
    rows = hilbert.with_shard(docs.union(copies).union(spark.createDataFrame([(None, None, None, None)], docs.schema)), ["source", "lang", "size"])
    found = rows.toPandas()
    sizes = found.groupby("shard").slot.agg(["count", "min", "max"])
    assert len(found) == docs.count() + 401 and len(sizes) == 24 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all()
    assert found.groupby("lang").shard.nunique().mean() < 20  # a filter on one language skips shards
    hilbert.write_shards(rows, str(tmp_path / "shards"), tasks_per_shard=1)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(found)
    assert not hilbert.with_shard(docs.limit(0), ["source", "size"]).collect()


def test_chat_text_reads_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id int, turn int, role string, text string")
    rows = {r.conv_id: r for r in chat.format_conversations(turns).select(
        "conv_id", "segments", chat.formatted_text().alias("formatted"), chat.read_turns(chat.formatted_text()).alias("turns")).collect()}
    for conv in {t[0] for t in TURNS}:
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        assert [tuple(t) for t in rows[conv].turns] == [(t[2] or "", t[3] or "") for t in own]
        learned = "".join(s.text for s in rows[conv].segments if s.learned)
        assert learned.replace("&lt;|", "<|").replace("&amp;", "&") == "".join(t[3] for t in own if t[2] == "assistant")
    assert rows[1].formatted.count("<|end|>") == 4  # neighbours of one role share a block


def test_long_common_beginnings_prune_as_well(spark):
    """Sources that begin alike, with column names that the operator uses itself."""
    rows = spark.range(4800).selectExpr(
        "id", "concat('https://example.org/', id % 10) as `a.b`", "id % 7 as number", "'x' as shard", "'y' as row", "id as curve")
    found = hilbert.with_shard(rows, ["a.b", "number"])
    assert found.columns == ["id", "a.b", "number", "row", "curve", "shard", "slot"]
    spread = found.groupBy("`a.b`").agg(F.count_distinct("shard").alias("n")).toPandas()
    assert len(spread) == 10 and spread.n.mean() < 9
