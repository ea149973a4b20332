"""The chain of calls that decided when each trace ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.plans.telemetry import unique_spans
from fleetlake.session import stored
from fleetlake.sources.tables import read_table

SPAN = ["trace_id", "span_id"]


def _to_first_spans(chains: DataFrame) -> DataFrame:
    """``chains`` with ``at`` moved to the first span of each span's chain, and ``steps`` counted from it.

    Every round doubles the distance that a span looks back, so the number of rounds grows with the logarithm of the longest
    chain. Spans that only follow each other in a circle have no first span and are left out.
    """
    chains = stored(chains, "chains")
    left = chains.where("not arrived").count()
    while left:
        ahead = chains.select("trace_id", F.col("span_id").alias("at"), F.col("at").alias("_at"), F.col("steps").alias("_steps"), F.col("arrived").alias("_arrived"))
        moved = chains.where("not arrived").join(ahead, ["trace_id", "at"]).withColumns(
            {"at": F.col("_at"), "steps": F.col("steps") + F.col("_steps"), "arrived": F.col("_arrived")})
        chains = stored(chains.where("arrived").unionByName(moved.select(chains.columns)), "chains")
        before, left = left, chains.where("not arrived").count()
        if left == before:  # a round always ends some chain, if any but circles are left
            break
    return chains.where("arrived")


def trace_critical_path(spans: DataFrame) -> DataFrame:
    """Per trace, the path from its last-ending first span over each span's last-ending child, and what each span adds.

    Children of a span are reduced to the chosen one before any join, so neither a huge trace nor a span with very many
    children is the work of one task.
    """
    s = unique_spans(spans).select(
        *SPAN, "parent_span_id", "service", "operation", "duration_us",
        # Orders spans by latest end, then smallest id.
        F.struct((-F.unix_micros("start_time") - F.col("duration_us")).alias("end"), "span_id", "duration_us").alias("rank"))
    s = stored(s, "spans")
    chosen = s.where("parent_span_id is not null").groupBy("trace_id", F.col("parent_span_id").alias("span_id")).agg(F.min("rank").alias("next"))
    nodes = stored(s.join(chosen, SPAN, "left").drop("rank"), "nodes")

    parents = nodes.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("next.span_id").alias("chosen"))
    linked = s.select(*SPAN, "parent_span_id", "rank").join(parents, ["trace_id", "parent_span_id"], "left")
    first = linked.where("chosen is null").groupBy("trace_id").agg(F.min("rank")["span_id"].alias("at"))
    follows = F.coalesce(F.col("chosen") == F.col("span_id"), F.lit(False))
    chains = _to_first_spans(linked.select(
        *SPAN, F.when(follows, F.col("parent_span_id")).otherwise(F.col("span_id")).alias("at"),
        follows.cast("int").alias("steps"), (~follows).alias("arrived")))
    own = F.greatest(F.col("duration_us") - F.coalesce("next.duration_us", F.lit(0)), F.lit(0))
    return chains.join(first, ["trace_id", "at"]).join(nodes, SPAN).select(
        "trace_id", (F.col("steps") + 1).alias("position"), "span_id", "service", "operation", own.alias("own_us"))


def trace_critical_path_job(spark: SparkSession, root: str) -> DataFrame:
    return trace_critical_path(read_table(spark, root, "spans"))


TRACE_CRITICAL_PATH_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT * FROM spans),
ranked AS (
  SELECT *, parent_span_id IS NULL OR NOT EXISTS (SELECT 1 FROM s p WHERE p.trace_id = s.trace_id AND p.span_id = s.parent_span_id) AS top FROM s
), best AS (
  SELECT *, row_number() OVER (PARTITION BY trace_id, top, CASE WHEN NOT top THEN parent_span_id END
                               ORDER BY epoch_us(start_time) + duration_us DESC, span_id) AS nth FROM ranked
), path AS (
  SELECT trace_id, 1 AS position, span_id FROM best WHERE top AND nth = 1
  UNION ALL
  SELECT c.trace_id, p.position + 1, c.span_id FROM path p JOIN best c
    ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id AND NOT c.top AND c.nth = 1
)
SELECT p.trace_id, p.position, p.span_id, s.service, s.operation,
       greatest(s.duration_us - coalesce(lead(s.duration_us) OVER (PARTITION BY p.trace_id ORDER BY p.position), 0), 0) AS own_us
FROM path p JOIN s ON s.trace_id = p.trace_id AND s.span_id = p.span_id
"""
