"""Gateway traffic in time: visits of clients, backlogs under a rate limit, outages of several backends, and routes from a table.

Order within a client or over the whole fleet comes from ranges of ``operators.ordering``, so that neither a client with a
third of all requests nor a question about all backends at once ends in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.ordering import cut_ranges, previous_values, running_minima, running_sums
from fleetlake.plans.gateway import unique_requests
from fleetlake.session import stored
from fleetlake.sources.tables import read_table

FAILED = "status is null or status >= 400"


def client_sessions(requests: DataFrame, gap_seconds: float = 1800) -> DataFrame:
    """Each client's visits: a request that comes ``gap_seconds`` or more after the one before opens a new one.

    A change of backend is counted between requests that got an answer, whatever lies between them.
    """
    order = ["ts", "request_id"]
    cut = cut_ranges(unique_requests(requests).select("client_id", *order, "backend"), ["client_id"], order)
    waited = F.unix_micros("ts") - F.unix_micros("prev_ts")
    opens = F.coalesce(waited >= round(gap_seconds * 1_000_000), F.lit(True)).cast("long")
    opened = stored(previous_values(cut, ["client_id"], order, ["ts"]).withColumn("session", opens), "session-starts")
    visits = stored(running_sums(opened, ["client_id"], order, ["session"], suffix="_no"), "visits")
    answered = previous_values(visits.where("backend is not null"), ["client_id"], order, ["session_no", "backend"])
    changed = (F.col("prev_session_no") == F.col("session_no")) & (F.col("prev_backend") != F.col("backend"))
    backends = answered.groupBy("client_id", "session_no").agg(
        F.count_distinct("backend").alias("backend_count"), F.count_if(changed).alias("backend_changes"))
    return visits.groupBy("client_id", "session_no").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("request_count"),
    ).join(backends, ["client_id", "session_no"], "left").fillna(0, ["backend_count", "backend_changes"]).drop("session_no")


CLIENT_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_log),
o AS (SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM r WINDOW w AS (PARTITION BY client_id ORDER BY ts, request_id)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY client_id ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS session FROM o),
a AS (SELECT request_id, backend <> lag(backend) OVER (PARTITION BY client_id, session ORDER BY ts, request_id) AS changed FROM s WHERE backend IS NOT NULL)
SELECT client_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS request_count,
       count(DISTINCT backend) AS backend_count, count(*) FILTER (WHERE changed) AS backend_changes
FROM s LEFT JOIN a USING (request_id) GROUP BY client_id, session
"""


def rate_backlog(requests: DataFrame, average: float = 5, burst: float = 10) -> DataFrame:
    """Per client, the most requests that any period held beyond ``average`` a second, and the moment when that was first reached.

    The excess of a period is the difference of one running value at its end and another at its start. The greatest excess up to
    a moment therefore needs the least earlier value only, never a pair of requests. Decimals keep it exact.
    """
    moments = unique_requests(requests).groupBy("client_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    counted = running_sums(moments, ["client_id"], ["ts"], ["n"])
    allowed = F.unix_micros("ts").cast("decimal(20,0)") * F.lit(Decimal(str(average)))
    upto = F.col("n_cum") * 1_000_000 - allowed
    levels = stored(counted.select("client_id", "ts", "n", upto.alias("after"), (upto - F.col("n") * 1_000_000).alias("before")), "levels")
    least = running_minima(levels, ["client_id"], ["ts"], ["before"])
    excess = ((F.col("after") - F.col("before_min")) / 1_000_000).cast("double")
    peak = F.max(F.struct((F.col("after") - F.col("before_min")).alias("value"), (-F.unix_micros("ts")).alias("at"), excess.alias("excess")))
    peaks = least.groupBy("client_id").agg(F.sum("n").alias("request_count"), peak.alias("peak"))
    return peaks.select("client_id", "request_count", F.col("peak.excess").alias("peak_excess"), F.timestamp_micros(-F.col("peak.at")).alias("peak_at"),
                        (F.col("peak.excess") > float(burst)).alias("over_burst"))


RATE_BACKLOG_SQL = """
WITH m AS (SELECT client_id, ts, count(*) AS n FROM (SELECT DISTINCT * FROM request_log) GROUP BY 1, 2),
c AS (SELECT *, CAST(sum(n) OVER (PARTITION BY client_id ORDER BY ts) AS BIGINT) * 1000000 - 5 * epoch_us(ts) AS after FROM m),
e AS (SELECT *, after - min(after - n * 1000000) OVER (PARTITION BY client_id ORDER BY ts) AS excess FROM c)
SELECT client_id, CAST(sum(n) AS BIGINT) AS request_count, max(excess) / 1000000 AS peak_excess,
       arg_max(ts, (excess, -epoch_us(ts))) AS peak_at, max(excess) > 10000000 AS over_burst
FROM e GROUP BY client_id
"""


def longest_prefixes(paths: DataFrame, routes: DataFrame) -> DataFrame:
    """``path`` and the longest ``route`` it starts with; paths without one are left out.

    A path is compared by its prefixes of the lengths that routes have, as equal values, so no path meets every route.
    """
    lengths = routes.agg(F.array_sort(F.collect_set(F.length("route"))).alias("lengths"))  # no more entries than the longest route has characters
    fitting = F.filter("lengths", lambda n: n <= F.length("path"))
    prefixes = paths.join(F.broadcast(lengths)).select("path", F.explode(F.transform(fitting, lambda n: F.substring("path", F.lit(1), n))).alias("route"))
    return prefixes.join(routes, "route").groupBy("path").agg(F.max_by("route", F.length("route")).alias("route"))


def route_table_traffic(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Requests, clients and failures of every ``route`` in a table of path prefixes, and of requests that fit none (NULL).

    Requests are reduced to their clients and paths before they meet the routes.
    """
    routes = routes.select("route").distinct()
    calls = unique_requests(requests).groupBy("path", "client_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.expr(FAILED)).alias("failed"))
    calls = stored(calls, "path-clients")
    routed = calls.join(longest_prefixes(calls.select("path").distinct(), routes), "path", "left")
    clients = routed.groupBy("route", "client_id").agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"))
    used = clients.groupBy("route").agg(
        F.sum("n").alias("request_count"), F.count("client_id").alias("client_count"), F.sum("failed").alias("failed_count"))
    unused = routes.join(used, "route", "left_anti").select("route", *[F.lit(0).cast("long").alias(c) for c in used.columns[1:]])
    return used.unionByName(unused)


def _outages(probes: DataFrame) -> DataFrame:
    """``backend, start_time, end_time`` from each first failed probe to the next good one; end NULL while it lasts."""
    good = F.coalesce(F.col("status") == 200, F.lit(False))
    latest = probes.groupBy("backend", "ts").agg(F.max_by(good, "probe_id").alias("good"))
    known = previous_values(latest, ["backend"], ["ts"], ["good"])
    turns = stored(known.where(F.col("good") != F.coalesce("prev_good", F.lit(True))).select(
        "backend", "ts", (~F.col("good")).cast("long").alias("outage")), "turns")
    numbered = running_sums(turns, ["backend"], ["ts"], ["outage"], suffix="_no")
    return numbered.groupBy("backend", "outage_no").agg(
        F.min("ts").alias("start_time"), F.max(F.when(F.col("outage") == 0, F.col("ts"))).alias("end_time")).drop("outage_no")


def _shared_outages(outages: DataFrame, least: int) -> DataFrame:
    """``period, start_time, end_time, most_down``: the longest stretches in which ``least`` backends or more are down."""
    turns = outages.select("start_time", "end_time", F.explode(F.array(F.lit(1), F.lit(-1))).alias("change")).select(
        F.when(F.col("change") == 1, F.col("start_time")).otherwise(F.col("end_time")).alias("ts"), "change").where("ts is not null")
    moments = turns.groupBy("ts").agg(F.sum("change").alias("down"))  # one fails as another recovers: no change
    down = stored(running_sums(moments, [], ["ts"], ["down"]).select("ts", F.col("down_cum").alias("down")), "down")
    many = previous_values(down, [], ["ts"], ["down"]).withColumn("_was", F.coalesce("prev_down", F.lit(0)) >= least)
    many = many.withColumn("begins", ((F.col("down") >= least) & ~F.col("_was")).cast("long"))
    inside = stored(many.where((F.col("down") >= least) | F.col("_was")).select("ts", "down", "begins"), "shared-outages")
    return running_sums(inside, [], ["ts"], ["begins"]).groupBy(F.col("begins_cum").alias("period")).agg(
        F.min("ts").alias("start_time"), F.max(F.when(F.col("down") < least, F.col("ts"))).alias("end_time"), F.max("down").cast("int").alias("most_down"))


def common_outages(probes: DataFrame, requests: DataFrame, least: int = 2) -> DataFrame:
    """Periods in which ``least`` backends or more were down at every moment, the backends concerned, and the requests in them.

    One pass over all moments in time order counts how many periods have begun and ended before each. That names the period of
    a request, and the first and last period of an outage, without comparing outages or requests with periods.
    """
    outages = stored(_outages(probes), "outages")
    periods = stored(_shared_outages(outages, least), "periods")

    def moments(rows: DataFrame, ts: str | Column, kind: int, **columns: Column) -> DataFrame:
        """Kinds order what happens at one moment: a period ends, outages, a period begins, requests."""
        return rows.select((F.col(ts) if isinstance(ts, str) else ts).alias("ts"), F.lit(kind).alias("kind"), *[c.alias(n) for n, c in columns.items()])

    one, endless = F.lit(1).cast("long"), F.to_timestamp(F.lit("9999-12-31 00:00:00"))
    name = F.struct("backend", "start_time")
    calls = unique_requests(requests).groupBy("ts").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.expr(FAILED)).alias("failed"))
    sweep = moments(periods.where("end_time is not null"), "end_time", 0, ended=one)
    for more in (moments(outages, "start_time", 1, outage=name), moments(outages, F.coalesce("end_time", endless), 1, outage=name, closes=F.lit(True)),
                 moments(periods, "start_time", 2, begun=one), moments(calls, "ts", 3, n=F.col("n"), failed=F.col("failed"))):
        sweep = sweep.unionByName(more, allowMissingColumns=True)
    sweep = running_sums(sweep.fillna(0, ["begun", "ended"]), [], ["ts", "kind"], ["begun", "ended"])
    sweep = stored(sweep, "sweep")

    hit = sweep.where("kind = 3 and begun_cum > ended_cum").groupBy(F.col("begun_cum").alias("period")).agg(
        F.sum("n").alias("request_count"), F.sum("failed").alias("failed_count"))
    spans = sweep.where("kind = 1").groupBy("outage").agg(
        (F.min("ended_cum") + 1).alias("first"), F.max(F.when(F.col("closes"), F.col("begun_cum"))).alias("last"))
    named = spans.where("first <= last").select(F.explode(F.sequence("first", "last")).alias("period"), F.col("outage.backend").alias("backend"))
    backends = named.groupBy("period").agg(F.array_sort(F.collect_set("backend")).alias("backends"))
    return periods.join(backends, "period").join(hit, "period", "left").fillna(0, ["request_count", "failed_count"]).select(
        "start_time", "end_time", "most_down", "backends", "request_count", "failed_count")


# -------------------------------------------------------------------------- jobs


def client_sessions_job(spark: SparkSession, root: str, gap_seconds: float = 1800) -> DataFrame:
    return client_sessions(read_table(spark, root, "request_log"), gap_seconds)


def rate_backlog_job(spark: SparkSession, root: str, average: float = 5, burst: float = 10) -> DataFrame:
    return rate_backlog(read_table(spark, root, "request_log"), average, burst)


def common_outages_job(spark: SparkSession, root: str, least: int = 2) -> DataFrame:
    return common_outages(read_table(spark, root, "health_probes"), read_table(spark, root, "request_log"), least)
