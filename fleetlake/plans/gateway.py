"""Gateway traffic: request outcomes, backend balance, sessions, health and rate audits.

``request_log`` may hold copies of a request (rows equal in ``request_id``); every
query counts a request once. Clients follow a power law, so per-client totals are
plain group-bys that combine map-side, and order-dependent questions (health runs,
the latest probe before a request) use range-partitioned ordering, because a window
partitioned by backend would put a quarter of the fleet's traffic on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import is_json_object, json_value
from fleetlake.operators.ordering import cut_ranges, forward_fill, previous_values, running_sums
from fleetlake.session import stored
from fleetlake.sources.tables import read_table


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (copies are identical, so any copy will do)."""
    return requests.dropDuplicates(["request_id"])


# ------------------------------------------------------------------------ outcomes


def request_outcome(status: Column, body: Column) -> Column:
    """Outcome of one request, first rule that applies.

    No response -> ERROR; HTTP >= 400 -> 'HTTP<code>'; body missing, empty or not JSON ->
    INVALID_JSON; JSON that is not an object -> ERROR; object with key ``instance`` ->
    its value as text; otherwise 'unknown'.
    """
    parsed = json_value(body)
    instance = F.try_variant_get(parsed, "$.instance", "string")
    return (
        F.when(status.isNull(), F.lit("ERROR"))
        .when(status >= 400, F.concat(F.lit("HTTP"), status.cast("string")))
        .when(parsed.isNull(), F.lit("INVALID_JSON"))
        .when(~is_json_object(parsed), F.lit("ERROR"))
        .when(instance.isNotNull(), instance)
        .otherwise(F.lit("unknown"))
    )


def client_outcomes(requests: DataFrame) -> DataFrame:
    """Requests per client and outcome."""
    r = unique_requests(requests)
    return r.groupBy("client_id", request_outcome(F.col("status"), F.col("body")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("request_count")
    )


CLIENT_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_log)
SELECT client_id,
       CASE WHEN status IS NULL THEN 'ERROR'
            WHEN status >= 400 THEN 'HTTP' || CAST(status AS VARCHAR)
            WHEN body IS NULL OR body = '' OR NOT json_valid(body) THEN 'INVALID_JSON'
            WHEN json_type(body) <> 'OBJECT' THEN 'ERROR'
            WHEN json_extract_string(body, '$.instance') IS NOT NULL THEN json_extract_string(body, '$.instance')
            ELSE 'unknown' END AS outcome,
       count(*) AS request_count
FROM r GROUP BY 1, 2
"""


def backend_distribution(requests: DataFrame) -> DataFrame:
    """Requests per (client, backend), per backend and in total, with shares.

    Everything derives from the (client, backend) counts, a table far smaller than the
    log; Spark reuses its shuffle output for the three levels.
    """
    cb = unique_requests(requests).groupBy("client_id", "backend").agg(F.count(F.lit(1)).alias("requests"))
    per_client = cb.groupBy("client_id").agg(F.sum("requests").alias("client_total"))
    client_level = cb.join(per_client, "client_id").select(
        F.lit("client_backend").alias("level"), "client_id", "backend", "requests",
        (F.col("requests") / F.col("client_total")).alias("share"),
    )
    # One row per backend: the grand total is a window over this handful of rows.
    backend = cb.groupBy("backend").agg(F.sum("requests").cast("long").alias("requests"))
    backend_level = backend.select(
        F.lit("backend").alias("level"), F.lit(None).cast("string").alias("client_id"), "backend",
        "requests", (F.col("requests") / F.sum("requests").over(Window.partitionBy())).alias("share"),
    )
    total_level = backend.agg(F.sum("requests").cast("long").alias("requests")).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("client_id"),
        F.lit(None).cast("string").alias("backend"), "requests", F.lit(1.0).alias("share"),
    )
    return client_level.unionByName(backend_level).unionByName(total_level)


BACKEND_DISTRIBUTION_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_log),
cb AS (SELECT client_id, backend, count(*) AS requests FROM r GROUP BY 1, 2),
ct AS (SELECT client_id, sum(requests) AS t FROM cb GROUP BY 1),
tot AS (SELECT sum(requests) AS t FROM cb)
SELECT 'client_backend' AS level, cb.client_id, cb.backend, cb.requests, cb.requests / ct.t AS share
FROM cb JOIN ct ON cb.client_id = ct.client_id
UNION ALL
SELECT 'backend', NULL, backend, CAST(sum(requests) AS BIGINT), sum(requests) / (SELECT t FROM tot) FROM cb GROUP BY backend
UNION ALL
SELECT 'total', NULL, NULL, CAST(t AS BIGINT), 1.0 FROM tot
"""


def sticky_sessions(requests: DataFrame) -> DataFrame:
    """Per client and cookie (NULL is one cookie): first backend, first/last n, count."""
    r = unique_requests(requests)
    return r.groupBy("client_id", "cookie").agg(
        F.min(F.struct("n", "backend"))["backend"].alias("first_backend"),
        F.min("n").alias("first_n"),
        F.max("n").alias("last_n"),
        F.count(F.lit(1)).alias("request_count"),
    )


STICKY_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_log)
SELECT client_id, cookie, arg_min_null(backend, n) AS first_backend, min(n) AS first_n, max(n) AS last_n,
       count(*) AS request_count
FROM r GROUP BY client_id, cookie
"""

# Default routing table: (path prefix, service); the longest matching prefix wins.
DEFAULT_ROUTES = (("/api/orders", "orders"), ("/api/users", "users"), ("/api", "api"), ("/", "web"))


def route_service(path: Column, routes: Sequence[tuple[str, str]] = DEFAULT_ROUTES) -> Column:
    """Service of the longest route prefix that ``path`` starts with (case-sensitive)."""
    expr = None
    for prefix, service in sorted(routes, key=lambda r: len(r[0]), reverse=True):
        cond = path.startswith(prefix)
        expr = F.when(cond, F.lit(service)) if expr is None else expr.when(cond, F.lit(service))
    return expr if expr is not None else F.lit(None).cast("string")


def route_traffic(requests: DataFrame, routes: Sequence[tuple[str, str]] = DEFAULT_ROUTES) -> DataFrame:
    """Requests per service by longest matching path prefix (no match -> NULL service)."""
    return unique_requests(requests).groupBy(route_service(F.col("path"), routes).alias("service")).agg(
        F.count(F.lit(1)).alias("request_count")
    )


ROUTE_TRAFFIC_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_log)
SELECT CASE WHEN starts_with(path, '/api/orders') THEN 'orders'
            WHEN starts_with(path, '/api/users') THEN 'users'
            WHEN starts_with(path, '/api') THEN 'api'
            WHEN starts_with(path, '/') THEN 'web' END AS service,
       count(*) AS request_count
FROM r GROUP BY 1
"""


def rate_audit(requests: DataFrame, average: int = 5, burst: int = 10, period_seconds: float = 1.0) -> DataFrame:
    """Client windows (epoch-aligned, ``period_seconds`` long) with more than ``average`` requests."""
    step = int(round(period_seconds * 1_000_000))
    micros = F.unix_micros("ts")
    window_start = F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
    counts = unique_requests(requests).groupBy("client_id", window_start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    return counts.where(F.col("requests") > average).select(
        "client_id", "window_start", "requests", (F.col("requests") > burst).alias("over_burst")
    )


RATE_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_log),
c AS (SELECT client_id, make_timestamp(epoch_us(ts) - epoch_us(ts) % 1000000) AS window_start, count(*) AS requests
      FROM r GROUP BY 1, 2)
SELECT client_id, window_start, requests, requests > 10 AS over_burst FROM c WHERE requests > 5
"""


# -------------------------------------------------------------------------- health


def _probe_state() -> Column:
    return F.when(F.col("status") == 200, F.lit("healthy")).otherwise(F.lit("unhealthy"))


def health_intervals(probes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Maximal runs of probes in one state per backend (ordered by ts, then probe id).

    Gaps and islands: a run starts where the state differs from the previous probe's;
    a running count of starts numbers the runs; a run ends where the next one starts.
    Both ordered steps share one cut into ranges, so one backend spreads over many tasks.
    """
    p = probes.select("backend", "ts", "probe_id", _probe_state().alias("state"))
    order = ["ts", "probe_id"]
    prev = previous_values(cut_ranges(p, ["backend"], order, partitions), ["backend"], order, ["state"])
    starts = prev.withColumn(
        "run_start",
        F.when(F.col("prev_state").isNull() | (F.col("prev_state") != F.col("state")), 1).otherwise(0).cast("long"),
    )
    numbered = running_sums(stored(starts, "probe-runs"), ["backend"], order, ["run_start"], suffix="_no")
    runs = numbered.groupBy("backend", F.col("run_start_no").alias("run")).agg(
        F.first("state").alias("state"),
        F.min("ts").alias("start_time"),
        F.count(F.lit(1)).alias("probe_count"),
    )
    following = runs.select("backend", (F.col("run") - 1).alias("run"), F.col("start_time").alias("end_time"))
    return runs.join(following, ["backend", "run"], "left").select(
        "backend", "state", "start_time", "end_time", "probe_count"
    )


HEALTH_INTERVALS_SQL = """
WITH p AS (
  SELECT backend, ts, probe_id, CASE WHEN status = 200 THEN 'healthy' ELSE 'unhealthy' END AS state
  FROM health_probes
), s AS (
  SELECT *, CASE WHEN lag(state) OVER w IS DISTINCT FROM state THEN 1 ELSE 0 END AS st
  FROM p WINDOW w AS (PARTITION BY backend ORDER BY ts, probe_id)
), n AS (
  SELECT *, sum(st) OVER (PARTITION BY backend ORDER BY ts, probe_id ROWS UNBOUNDED PRECEDING) AS run FROM s
), runs AS (
  SELECT backend, run, any_value(state) AS state, min(ts) AS start_time, count(*) AS probe_count FROM n GROUP BY 1, 2
)
SELECT a.backend, a.state, a.start_time, b.start_time AS end_time, a.probe_count
FROM runs a LEFT JOIN runs b ON a.backend = b.backend AND b.run = a.run + 1
"""


def requests_to_unhealthy(requests: DataFrame, probes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Requests whose backend's latest probe at or before the request had failed.

    An as-of join written as one ordered pass: probes and requests of a backend are
    merged in time order (a probe before a request at the same instant, probes by id)
    and the latest probe is carried forward onto each request. Range partitioning on
    (backend, time) keeps a busy backend spread over many tasks; no pair of rows is
    ever formed beyond the one probe each request needs.
    """
    r = unique_requests(requests).where(F.col("backend").isNotNull()).select(
        "backend", "ts", F.lit(1).alias("kind"), F.col("request_id").alias("id"),
        F.lit(None).cast("struct<ts:timestamp,status:int>").alias("probe"),
    )
    p = probes.select(
        "backend", "ts", F.lit(0).alias("kind"), F.col("probe_id").alias("id"),
        F.struct("ts", "status").alias("probe"),
    )
    filled = forward_fill(r.unionByName(p), ["backend"], ["ts", "kind", "id"], ["probe"], partitions)
    hits = filled.where((F.col("kind") == 1) & F.col("last_probe").isNotNull())
    return hits.where(F.col("last_probe.status").isNull() | (F.col("last_probe.status") != 200)).select(
        F.col("id").alias("request_id"), "backend", "ts",
        F.col("last_probe.ts").alias("probe_ts"), F.col("last_probe.status").alias("probe_status"),
    )


REQUESTS_TO_UNHEALTHY_SQL = """
WITH r AS (SELECT DISTINCT request_id, backend, ts FROM request_log WHERE backend IS NOT NULL),
m AS (
  SELECT r.request_id, r.backend, r.ts,
         arg_max_null(p.ts, (p.ts, p.probe_id)) AS probe_ts, arg_max_null(p.status, (p.ts, p.probe_id)) AS probe_status
  FROM r JOIN health_probes p ON p.backend = r.backend AND p.ts <= r.ts
  GROUP BY r.request_id, r.backend, r.ts
)
SELECT * FROM m WHERE probe_status IS NULL OR probe_status <> 200
"""


# ------------------------------------------------------------------------- streams


def sse_reassemble(messages: DataFrame) -> DataFrame:
    """Text of each server-sent-event stream from its captured lines, in seq order.

    Empty lines are skipped; every other line is stripped of surrounding white space
    and loses its first five characters (the field name and colon). The lines of one
    stream are gathered, sorted by seq and joined inside that stream's group.
    """
    used = messages.where((F.col("channel") == "sse") & (F.col("line") != "")).select(
        "stream_id", "seq",
        F.expr("substring(trim(BOTH ' \\t\\r\\n' FROM line), 6)").alias("piece"),
    )
    grouped = used.groupBy("stream_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "piece"))).alias("parts"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return grouped.select(
        "stream_id", F.array_join(F.transform("parts", lambda x: x["piece"]), "").alias("text"), "line_count"
    )


SSE_REASSEMBLE_SQL = """
SELECT stream_id,
       string_agg(substr(trim(line, ' ' || chr(9) || chr(13) || chr(10)), 6), '' ORDER BY seq) AS text,
       count(*) AS line_count
FROM stream_messages WHERE channel = 'sse' AND line <> ''
GROUP BY stream_id
"""


def collect_messages(messages: DataFrame) -> DataFrame:
    """Per client-streamed (gRPC) call: message count and the messages in seq order."""
    grpc = messages.where(F.col("channel") == "grpc")
    grouped = grpc.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.array_sort(F.collect_list(F.struct("seq", "message_id", "line"))).alias("m"),
    )
    return grouped.select("stream_id", "message_count", F.transform("m", lambda x: x["line"]).alias("messages"))


COLLECT_MESSAGES_SQL = """
SELECT stream_id, count(*) AS message_count, list(line ORDER BY seq, message_id) AS messages
FROM stream_messages WHERE channel = 'grpc' GROUP BY stream_id
"""


# -------------------------------------------------------------------------- jobs


def client_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return client_outcomes(read_table(spark, root, "request_log"))


def backend_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return backend_distribution(read_table(spark, root, "request_log"))


def sticky_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return sticky_sessions(read_table(spark, root, "request_log"))


def route_traffic_job(spark: SparkSession, root: str, routes=DEFAULT_ROUTES) -> DataFrame:
    return route_traffic(read_table(spark, root, "request_log"), routes)


def rate_audit_job(spark: SparkSession, root: str, average: int = 5, burst: int = 10, period_seconds: float = 1.0):
    return rate_audit(read_table(spark, root, "request_log"), average, burst, period_seconds)


def health_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return health_intervals(read_table(spark, root, "health_probes"))


def requests_to_unhealthy_job(spark: SparkSession, root: str) -> DataFrame:
    return requests_to_unhealthy(read_table(spark, root, "request_log"), read_table(spark, root, "health_probes"))


def sse_reassemble_job(spark: SparkSession, root: str) -> DataFrame:
    return sse_reassemble(read_table(spark, root, "stream_messages"))


def collect_messages_job(spark: SparkSession, root: str) -> DataFrame:
    return collect_messages(read_table(spark, root, "stream_messages"))
