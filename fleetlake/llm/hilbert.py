"""Shards along a Hilbert curve over document metadata, with DataFrame expressions only.

Rows near each other on the curve are near in every dimension, so each shard covers a small box of sources, languages and
sizes. A reader that filters on any of them skips most shards by their column bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.texts import stored, table
from fleetlake.operators.ordering import running_sums

SHARDS = 24
#: Each dimension is cut into 2^LEVEL_BITS levels of about equal row counts.
LEVEL_BITS = 5


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _has(value: Column, bit: Column) -> Column:
    return value.bitwiseAND(bit) != 0


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell given by its integer ``levels``, each of ``bits`` bits.

    Follows Skilling's transposition: undo the curve's rotations from the coarsest bit to the finest, then read the Gray code.
    """
    axes = range(len(levels))

    def steps(last_bit: int) -> Column:
        return F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis"))
                         for b in range(bits - 1, last_bit - 1, -1) for i in axes])

    def turn(cell: Column, step: Column) -> Column:
        own, low = F.get(cell, step.axis), step.bit - 1
        swap = F.get(cell, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        first = F.when(_has(own, step.bit), low).otherwise(swap)
        other = F.when(_has(own, step.bit), 0).otherwise(swap)
        return F.transform(cell, lambda v, i: v.bitwiseXOR(F.when(i == 0, first).when(i == step.axis, other).otherwise(0)))

    def gray(cell: Column) -> Column:
        return F.transform(cell, lambda v, i: F.aggregate(F.slice(cell, 1, i), v, lambda a, b: a.bitwiseXOR(b)))

    def read(cell: Column) -> Column:
        last = F.get(cell, F.lit(len(levels) - 1))
        flips = F.aggregate(F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]), F.lit(0),
                            lambda t, bit: F.when(_has(last, bit), t.bitwiseXOR(bit - 1)).otherwise(t))
        return _let(flips, lambda t: F.aggregate(
            steps(0), F.lit(0).cast("long"),
            lambda index, p: index * 2 + _has(F.get(cell, p.axis).bitwiseXOR(t), p.bit).cast("long")))

    turned = F.aggregate(steps(1), F.array(*[c.cast("int") for c in levels]), turn)
    return _let(turned, lambda cell: _let(gray(cell), read))


def _text_levels(rows: DataFrame, column: str, bits: int) -> DataFrame:
    """``value, level``: the distinct texts in order, cut into levels of about equal row counts. NULL is lowest."""
    counts = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranked = stored(running_sums(counts, [], ["value"], ["n"]), "text-levels")
    total = ranked.agg(F.max("n_cum")).first()[0] or 1
    return ranked.select("value", F.expr(f"cast((n_cum - n) * {1 << bits} div {total} as int)").alias("level"))


def with_shard(rows: DataFrame, dimensions: list[str], shards: int = SHARDS, bits: int = LEVEL_BITS) -> DataFrame:
    """``rows`` with their ``shard`` (from 0) and ``slot`` in it (gapless from 0), in curve order.

    Row counts of shards differ by at most one. Equal rows are told apart by their row number, so a value that a third of all
    rows share is cut over tasks and shards like any other. An empty table gives no shard. Columns named ``shard`` or
    ``slot`` are replaced.
    """
    kinds = dict(rows.dtypes)
    numeric = [i for i, c in enumerate(dimensions) if kinds[c] != "string"]
    values = [F.col(f"`{c}`") if i not in numeric else F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float("-inf"))) for i, c in enumerate(dimensions)]
    numbered = stored(rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("row"),
        *[v.alias(f"value_{i}") for i, v in enumerate(values)], F.monotonically_increasing_id().alias("number")), "shard-rows")
    cuts = [i / 2**bits for i in range(1, 2**bits)]
    bounds = numbered.agg(F.lit(0), *[F.percentile_approx(f"value_{i}", cuts, 10_000).alias(f"value_{i}") for i in numeric]).first()
    levels = numbered
    for i in range(len(dimensions)):
        if i in numeric:
            own, above = F.col(f"value_{i}"), F.array(*[F.lit(x) for x in sorted(set(bounds[f"value_{i}"] or [0.0]))])
            levels = levels.withColumn(f"level_{i}", F.aggregate(above, F.lit(0), lambda n, x: n + (x < own).cast("int")))
        else:
            texts = _text_levels(numbered, f"value_{i}", bits).withColumnsRenamed({"value": f"text_{i}", "level": f"level_{i}"})
            levels = levels.join(texts, F.col(f"value_{i}").eqNullSafe(F.col(f"text_{i}")))

    curve = levels.select("row", "number", hilbert_index([F.col(f"level_{i}") for i in range(len(dimensions))], bits).alias("curve"))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = curve.repartitionByRange(tasks, "curve", "number").sortWithinPartitions("curve", "number")
    # The lower 33 bits of a generated id count the rows of its partition, in the order just made.
    number = F.monotonically_increasing_id()
    ordered = stored(ordered.select(
        "row", F.shiftright(number, 33).alias("part"), number.bitwiseAND((1 << 33) - 1).alias("at")), "shard-order")

    # One row for each task, so one small window.
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(everything).alias("total"))
    placed = ordered.join(F.broadcast(parts), "part").withColumn("position", F.col("before") + F.col("at"))
    placed = placed.withColumn("shard", F.expr(f"cast(position * {shards} div total as int)"))
    slot = F.expr(f"position - (shard * total + {shards - 1}) div {shards}")
    return placed.select("row.*", "shard", slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str, tasks_per_shard: int = 8) -> None:
    """Write rows that have ``shard`` and ``slot`` as ``path``/shard=N files, each a run of the curve with narrow column bounds."""
    rows = sharded.repartitionByRange(tasks_per_shard * SHARDS, "shard", "slot").sortWithinPartitions("shard", "slot")
    rows.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, cut from the curve over source, language and size."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    docs = table(spark, root, "documents").select(
        "doc_id", "source", "lang", size.alias("size"), F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return with_shard(docs, ["source", "lang", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
