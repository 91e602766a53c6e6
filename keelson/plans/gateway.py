"""Jobs over the front-gateway access log (``gateway_lines``).

Every job starts from :func:`keelson.sources.gateway.requests`, the well-formed lines as typed
records; Catalyst prunes the fields a job does not use. Aggregates combine partially before
their shuffle, which matters here: one crawler user makes a large share of all requests.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keelson.operators.layout import persisted
from keelson.operators.layout import rebalance as spread
from keelson.operators.metrics import Measure, write_measured, write_observed
from keelson.operators.ordering import first_k_positions, rows_in_order, top_k
from keelson.operators.rows import flat_map
from keelson.operators.sketches import distinct_per_group, quantiles_per_group
from keelson.session import new_output_folder
from keelson.sources.gateway import (
    RECORD_COLUMNS,
    path_of,
    requests,
    search_term,
    utc_day,
    utc_hour,
    with_request_fields,
    without_final_cr,
)
from keelson.sources.outcomes import read_outcome, store_outcomes
from keelson.sources.sinks import Store, parquet_files, read_parquet_files
from keelson.sources.tables import literal_table, read_table

# DuckDB statement of the well-formed lines, shared by the job statements below.
REQUESTS_SQL = r"""
WITH g AS (
  SELECT line_id, received_at, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM gateway_lines),
m AS (
  SELECT line_id, received_at, line, body,
         regexp_full_match(body, '([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z) ([^ "]+) ([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+) u=([0-9]+|-) "([^ "]+) ([^ "]+) ([^ "]+)" ([0-9]+) ([0-9]+) ([0-9]+)ms "([^"]*)"') AS shape,
         regexp_extract(body, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z) ([^ "]+) ([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+) u=([0-9]+|-) "([^ "]+) ([^ "]+) ([^ "]+)" ([0-9]+) ([0-9]+) ([0-9]+)ms "([^"]*)"$',
                        ['ts', 'node', 'ip', 'usr', 'method', 'url', 'proto', 'status', 'bytes', 'lat', 'agent']) AS f
  FROM g),
typed AS (
  SELECT line_id, line, body, received_at, shape, f.usr AS usr,
         try_strptime(f.ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS ts_utc,
         f.node AS node, f.ip AS client_ip,
         CASE WHEN f.usr = '-' THEN NULL ELSE TRY_CAST(f.usr AS BIGINT) END AS user_id,
         f.method AS method, f.url AS url, TRY_CAST(f.status AS INTEGER) AS status,
         TRY_CAST(f.bytes AS BIGINT) AS bytes, TRY_CAST(f.lat AS BIGINT) AS latency_ms, f.agent AS agent
  FROM m),
requests AS (
  SELECT line_id, ts_utc AT TIME ZONE 'UTC' AS event_time, ts_utc, node, client_ip, user_id, method, url,
         status, bytes, latency_ms, agent, received_at, body
  FROM typed
  WHERE shape AND ts_utc IS NOT NULL AND (usr = '-' OR user_id IS NOT NULL)
    AND status IS NOT NULL AND bytes IS NOT NULL AND latency_ms IS NOT NULL)
"""


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gateway_lines")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return requests(_log(spark, root))


GATEWAY_PARSE_SQL = (
    REQUESTS_SQL
    + """SELECT line_id, event_time, node, client_ip, user_id, method, url, status, bytes, latency_ms,
       agent, received_at FROM requests"""
)


def parse_log(spark: SparkSession, root: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Store typed request records and quarantined lines in one pass; return both, read back."""
    target = out or new_output_folder(spark, "gateway_parse")
    parsed = with_request_fields(_log(spark, root)).drop("node").withColumnRenamed(
        "node_in_line", "node"
    )
    store_outcomes(parsed, F.col("well_formed"), RECORD_COLUMNS, ["line_id", "line"], target)
    return (
        read_outcome(spark, target, "record", RECORD_COLUMNS),
        read_outcome(spark, target, "quarantine", ["line_id", "line"]),
    )


def gateway_parse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed records of the well-formed log lines (stored; malformed lines stored aside)."""
    return parse_log(spark, root, out)[0]


GATEWAY_STATUS_COUNTS_SQL = REQUESTS_SQL + "SELECT status, count(*) AS cnt FROM requests GROUP BY status"


def gateway_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per HTTP status."""
    return _requests(spark, root).groupBy("status").agg(F.count(F.lit(1)).alias("cnt"))


GATEWAY_NODE_ERRORS_SQL = (
    REQUESTS_SQL
    + """SELECT node, CAST(ts_utc AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 500 AND 599))::DOUBLE / count(*) AS error_rate
FROM requests GROUP BY node, day"""
)


def gateway_node_errors(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests, server errors (5xx) and error rate of every node named in the lines."""
    daily = _requests(spark, root).groupBy("node", utc_day(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
    )
    return daily.withColumn("error_rate", F.col("server_errors").cast("double") / F.col("requests"))


GATEWAY_SEARCH_TERMS_SQL = (
    REQUESTS_SQL
    + """, params AS (
  SELECT CASE WHEN position('?' IN url) > 0 THEN '&' || substr(url, position('?' IN url) + 1) END AS p
  FROM requests)
SELECT regexp_extract(p, '&q=([^&]*)', 1) AS term, count(*) AS cnt FROM params
WHERE regexp_matches(p, '&q=') GROUP BY term"""
)


def gateway_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """How often each search term (the ``q`` query parameter, as stored) was sent."""
    terms = _requests(spark, root).select(search_term(F.col("url")).alias("term")).where(F.col("term").isNotNull())
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("cnt"))


GATEWAY_USER_REQUESTS_SQL = (
    REQUESTS_SQL
    + """SELECT user_id, count(*) AS requests, sum(bytes)::BIGINT AS bytes,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM requests WHERE user_id IS NOT NULL GROUP BY user_id"""
)


def gateway_user_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per signed-in user: requests, bytes, first and last request time (from the line)."""
    signed_in = _requests(spark, root).where(F.col("user_id").isNotNull())
    return signed_in.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").alias("bytes"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


GATEWAY_SESSIONS_SQL = (
    REQUESTS_SQL
    + """, once AS (SELECT DISTINCT body, user_id, event_time, bytes FROM requests WHERE user_id IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN event_time <= lag(event_time) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS first
  FROM once WINDOW w AS (PARTITION BY user_id ORDER BY event_time, body)),
numbered AS (SELECT *, sum(first) OVER (PARTITION BY user_id ORDER BY event_time, body) AS visit FROM flagged)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
       sum(bytes)::BIGINT AS bytes
FROM numbered GROUP BY user_id, visit"""
)


def _joined_visits(parts: DataFrame, keys: list[str], silence: str) -> DataFrame:
    """Joins parts of visits, which don't overlap, unless more than ``silence`` lies between them."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    near = F.col("session_start") <= F.lag("session_end").over(order) + F.expr(f"INTERVAL {silence}")
    flagged = parts.withColumn("first", F.when(near, 0).otherwise(1))
    numbered = flagged.withColumn("visit", F.sum("first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("bytes").alias("bytes"),
    )


def gateway_sessions(spark: SparkSession, root: str, silence: str = "30 MINUTES") -> DataFrame:
    """Visits of each signed-in user: runs of requests with at most ``silence`` between them.

    Visits are formed within each hour first and joined across hours afterwards, so that the
    crawler's requests are spread over as many tasks as there are hours. Redelivered copies of a
    line count once.
    """
    signed_in = _requests(spark, root).where(F.col("user_id").isNotNull())
    once = signed_in.select(without_final_cr(F.col("line")).alias("body"), "user_id", "event_time", "bytes").distinct()
    single = once.select(
        "user_id",
        utc_hour(F.col("event_time")).alias("hour"),
        F.col("event_time").alias("session_start"),
        F.col("event_time").alias("session_end"),
        F.lit(1).cast("bigint").alias("requests"),
        "bytes",
    )
    hourly = _joined_visits(single, ["user_id", "hour"], silence)
    return _joined_visits(hourly.drop("hour", "visit"), ["user_id"], silence).drop("visit")


GATEWAY_TOP_PATHS_SQL = (
    REQUESTS_SQL
    + """SELECT (row_number() OVER (ORDER BY requests DESC, path))::INT AS rank, path, requests
FROM (SELECT split_part(url, '?', 1) AS path, count(*) AS requests FROM requests GROUP BY path)
QUALIFY rank <= 10"""
)


def gateway_top_paths(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most requested URL paths (query strings removed), ranked."""
    per_path = _requests(spark, root).groupBy(path_of(F.col("url")).alias("path")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    ranked = top_k(per_path, [F.col("requests").desc(), F.col("path").asc()], n)
    return ranked.select("rank", "path", "requests")


GATEWAY_HOURLY_TRAFFIC_SQL = (
    REQUESTS_SQL
    + """SELECT date_trunc('hour', ts_utc) AT TIME ZONE 'UTC' AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors, sum(bytes)::BIGINT AS bytes
FROM requests GROUP BY 1"""
)


def gateway_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Requests, server errors and bytes per UTC hour of request time."""
    return _requests(spark, root).groupBy(utc_hour(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.sum("bytes").alias("bytes"),
    )


GATEWAY_LATE_LINES_SQL = (
    REQUESTS_SQL
    + """SELECT line_id, node, event_time, received_at,
       (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM requests WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000"""
)


def gateway_late_lines(spark: SparkSession, root: str, threshold_seconds: int = 3600) -> DataFrame:
    """Lines that reached the collector more than ``threshold_seconds`` after the request."""
    delay_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_time"))
    late = _requests(spark, root).where(delay_us > F.lit(threshold_seconds * 1_000_000))
    return late.select(
        "line_id", "node", "event_time", "received_at", (delay_us / F.lit(1e6)).alias("delay_seconds")
    )


TAKE_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY received_at, line_id) - 1)::INT AS pos, line_id, received_at, line
FROM gateway_lines QUALIFY pos < 3"""


def take_rows(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The first ``n`` rows in arrival order (received_at, then line_id)."""
    lines = read_table(spark, root, "gateway_lines").select("line_id", "received_at", "line")
    return first_k_positions(lines, [F.col("received_at"), F.col("line_id")], n).select(
        "pos", "line_id", "received_at", "line"
    )


GATEWAY_DISTINCT_LINES_SQL = """
SELECT line, min(line_id) AS first_line_id, count(*) AS copies FROM gateway_lines GROUP BY line"""


def gateway_distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct line text with its first line_id and number of copies."""
    lines = read_table(spark, root, "gateway_lines")
    return lines.groupBy("line").agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"))


CACHED_LINE_COUNT_SQL = """
SELECT 1 AS pass, count(*) AS cnt FROM gateway_lines UNION ALL SELECT 2, count(*) FROM gateway_lines"""


def cached_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Count the log twice; the first pass fills a memory-and-disk cache the second reads."""
    lines = read_table(spark, root, "gateway_lines")
    with persisted(lines) as kept:
        first = kept.count()
        second = kept.count()
    return spark.createDataFrame([(1, first), (2, second)], "pass INT, cnt BIGINT")


OBSERVED_LINE_COUNT_SQL = "SELECT count(*) AS n FROM gateway_lines"


def observed_line_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Copy (line_id, line) out and count the rows in that same pass."""
    target = out or new_output_folder(spark, "gateway_copy")
    lines = read_table(spark, root, "gateway_lines").select("line_id", "line")
    metrics = write_observed(lines, {"n": F.count(F.lit(1))}, target)
    return spark.createDataFrame([(int(metrics["n"]),)], "n BIGINT")


REBALANCE_SQL = "SELECT line_id, line FROM gateway_lines"


def rebalance(spark: SparkSession, root: str, partitions: int = 64) -> DataFrame:
    """The log spread round-robin over ``partitions`` partitions."""
    return spread(read_table(spark, root, "gateway_lines").select("line_id", "line"), partitions)


def gateway_daily_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: exact signed-in requests and an estimate of distinct users (HyperLogLog)."""
    signed_in = _requests(spark, root).where(F.col("user_id").isNotNull())
    days = signed_in.select(utc_day(F.col("event_time")).alias("day"), "user_id")
    estimated = distinct_per_group(days, ["day"], "user_id")
    return estimated.select("day", F.col("rows").alias("requests"), F.col("distinct").alias("users"))


def gateway_latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per URL path: exact request count and approximate p50/p95/p99 latency (KLL sketches)."""
    paths = _requests(spark, root).select(path_of(F.col("url")).alias("path"), "latency_ms")
    estimated = quantiles_per_group(paths, ["path"], "latency_ms", [0.5, 0.95, 0.99])
    q = F.col("quantiles")
    return estimated.select(
        "path", F.col("rows").alias("requests"), q[0].alias("p50"), q[1].alias("p95"), q[2].alias("p99")
    )


# HTTP status classes by leading digit, as named by the HTTP specification.
STATUS_CLASSES = [
    (1, "informational"),
    (2, "success"),
    (3, "redirection"),
    (4, "client error"),
    (5, "server error"),
]

STATUS_CLASS_COUNTS_SQL = (
    REQUESTS_SQL
    + """, classes(status_class, label) AS (VALUES (1, 'informational'), (2, 'success'),
    (3, 'redirection'), (4, 'client error'), (5, 'server error'))
SELECT r.status_class, c.label, r.requests
FROM (SELECT (status // 100)::INT AS status_class, count(*) AS requests FROM requests GROUP BY 1) r
LEFT JOIN classes c USING (status_class)"""
)


def status_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per status class (2xx, 4xx, ...) labelled from a small literal lookup table.

    Requests are counted per class first; the lookup joins the handful of resulting rows.
    """
    classes = literal_table(spark, STATUS_CLASSES, "status_class INT, label STRING")
    per_class = _requests(spark, root).groupBy((F.col("status") / F.lit(100)).cast("int").alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    return per_class.join(F.broadcast(classes), "status_class", "left").select("status_class", "label", "requests")


def gateway_node_partition_skew(spark: SparkSession, root: str, partitions: int = 16) -> DataFrame:
    """Rows of each node and of the partition it shares when the log is routed by node."""
    routed = _log(spark, root).select("node").repartition(partitions, "node")
    nodes = routed.groupBy("node", F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("node_rows"))
    whole = Window.partitionBy("pid")
    return nodes.select("node", "node_rows", "pid", F.sum("node_rows").over(whole).alias("partition_rows"))


CUSTOM_FLAT_MAP_SQL = (
    REQUESTS_SQL
    + """, kept AS (
  SELECT line_id, list_filter(string_split(url[strpos(url, '?') + 1:], '&'), lambda p: p <> '') AS pieces
  FROM requests WHERE contains(url, '?')),
each AS (SELECT line_id, unnest(range(len(pieces))) AS pos, unnest(pieces) AS piece FROM kept)
SELECT line_id, pos::INTEGER AS pos, split_part(piece, '=', 1) AS name,
       CASE WHEN contains(piece, '=') THEN piece[strpos(piece, '=') + 1:] END AS value
FROM each"""
)


def url_parameters(url: str) -> Iterator[tuple[int, str, str | None]]:
    """Position, name and value of each parameter after the first '?'; undecoded."""
    pieces = [p for p in url.partition("?")[2].split("&") if p]
    for pos, piece in enumerate(pieces):
        name, equals, value = piece.partition("=")
        yield pos, name, value if equals else None


def custom_flat_map(
    spark: SparkSession,
    root: str,
    function: Callable[[str], Iterable[tuple]] = url_parameters,
    schema: str = "pos INT, name STRING, value STRING",
) -> DataFrame:
    """All rows that the caller's function makes of each request's url, after the request's line id."""
    urls = _requests(spark, root).select("line_id", "url")
    return flat_map(urls, F.col("url"), function, schema).drop("url")


CUSTOM_WRITE_METRIC_SQL = "SELECT length(line) // 50 * 50 AS bucket, count(*) AS cnt FROM gateway_lines GROUP BY bucket"


def _count_length(lengths: Counter, row: dict) -> Counter:
    lengths[len(row["line"]) // 50 * 50] += 1
    return lengths


LINE_LENGTHS = Measure(Counter, _count_length, operator.add)


def custom_write_metric(
    spark: SparkSession, root: str, measure: Measure = LINE_LENGTHS, schema: str = "bucket BIGINT, cnt BIGINT", folder: str | None = None
) -> DataFrame:
    """Write all raw lines to ``folder``, and return the pairs of the caller's measure collected meanwhile."""
    lines = _log(spark, root).select("line_id", "line")
    store = parquet_files(spark, folder or new_output_folder(spark, "gateway_lines"), lines.schema)
    return spark.createDataFrame(sorted(write_measured(lines, store, measure).items()), schema)


GATEWAY_ORDERED_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY received_at, line_id) - 1 AS pos, line_id, received_at, line FROM gateway_lines"""


def store_received(rows: Iterable[Row], store: Store, rows_at_once: int = 50_000) -> None:
    """Number rows as they come and store them, a batch at a time."""
    connection = store.connect()
    try:
        numbered = enumerate(rows)
        while part := list(islice(numbered, rows_at_once)):
            connection.send(pa.RecordBatch.from_pylist([{"pos": pos, **row.asDict()} for pos, row in part]))
        receipt = connection.commit()
    finally:
        connection.close()
    store.publish([receipt])


def gateway_ordered_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Receive the log in order of arrival in this process, piece by piece, and read back what it stored."""
    # Instants travel as numbers, since Python would give them in this machine's time zone.
    log = _log(spark, root).select("line_id", F.unix_micros("received_at").alias("received_us"), "line")
    target = folder or new_output_folder(spark, "gateway_export")
    schema = StructType([StructField("pos", LongType()), *log.schema.fields])
    store_received(rows_in_order(log, [F.col("received_us"), F.col("line_id")]), parquet_files(spark, target, schema))
    stored = read_parquet_files(spark, target, schema)
    return stored.select("pos", "line_id", F.timestamp_micros("received_us").alias("received_at"), "line")


GATEWAY_CHECKOUT_PAYMENTS_SQL = (
    REQUESTS_SQL
    + """, once AS (
  SELECT *, split_part(url, '?', 1) AS path FROM requests
  QUALIFY row_number() OVER (PARTITION BY body ORDER BY received_at, line_id) = 1),
steps AS (
  SELECT line_id, user_id, event_time, path = '/api/v2/checkout' AS checkout FROM once
  WHERE user_id IS NOT NULL
    AND (path = '/api/v2/checkout' OR path = '/api/v2/payment/confirm' AND status BETWEEN 200 AND 299)),
next AS (
  SELECT *, lead(event_time) OVER w AS next_at, lead(checkout) OVER w AS next_checkout
  FROM steps WINDOW w AS (PARTITION BY user_id ORDER BY event_time, line_id))
SELECT line_id, user_id, event_time AS checkout_at, CASE WHEN NOT next_checkout THEN next_at END AS paid_at
FROM next WHERE checkout"""
)


def gateway_checkout_payments(
    spark: SparkSession, root: str, checkout: str = "/api/v2/checkout", payment: str = "/api/v2/payment/confirm"
) -> DataFrame:
    """Every checkout with the time of the payment that the user made next; null if another checkout came first, or none.

    A user's steps are ordered within each day, and only the first one of a day is handed to the day
    before, so that no task sorts all steps of a very active user.
    """
    path, body = path_of(F.col("url")), without_final_cr(F.col("line"))
    log = requests(_log(spark, root).select("line_id", "received_at", "line"))
    wanted = log.where(F.col("user_id").isNotNull() & ((path == checkout) | ((path == payment) & F.col("status").between(200, 299))))
    # Equal lines agree in everything but their id and arrival.
    first = wanted.groupBy(body.alias("body"), "user_id", "event_time", (path == checkout).alias("is_checkout")).agg(
        F.min(F.struct("received_at", "line_id"))["line_id"].alias("line_id")
    )
    steps = first.select("user_id", "is_checkout", F.struct("event_time", "line_id").alias("at"), utc_day(F.col("event_time")).alias("day"))
    step = F.struct("at", "is_checkout")
    following = F.lead(step).over(Window.partitionBy("user_id", "day").orderBy("at"))
    of_days = steps.groupBy("user_id", "day").agg(F.min(step).alias("first"))
    next_day = of_days.select("user_id", "day", F.lead("first").over(Window.partitionBy("user_id").orderBy("day")).alias("later"))
    linked = steps.withColumn("next", following).join(next_day, ["user_id", "day"])
    after = F.coalesce("next", "later")
    paid = F.when(~after["is_checkout"], after["at"]["event_time"])
    return linked.where("is_checkout").select("at.line_id", "user_id", F.col("at.event_time").alias("checkout_at"), paid.alias("paid_at"))


GATEWAY_USER_RETENTION_SQL = (
    REQUESTS_SQL
    + """, weeks AS (SELECT DISTINCT user_id, date_trunc('week', ts_utc)::DATE AS week FROM requests WHERE user_id IS NOT NULL),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort FROM weeks)
SELECT cohort, ((week - cohort) // 7)::INTEGER AS weeks_later, count(*) AS users,
       count(*) / max(sum(CASE WHEN week = cohort THEN 1 ELSE 0 END)) OVER (PARTITION BY cohort) AS share
FROM cohorts GROUP BY cohort, week"""
)


def gateway_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen in a week, how many made requests in each week since; weeks begin on Monday, UTC."""
    signed_in = _requests(spark, root).where("user_id is not null")
    # Day 0 is a Thursday, so weeks begin three days earlier.
    week = F.floor((F.unix_date(utc_day(F.col("event_time"))) + 3) / 7).cast("int")
    weeks = signed_in.select("user_id", week.alias("week")).distinct()
    first = weeks.groupBy("user_id").agg(F.min("week").alias("first"))
    users = weeks.join(first, "user_id").groupBy("first", (F.col("week") - F.col("first")).alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max("users").over(Window.partitionBy("first"))  # all of a cohort's users came in its own week
    return users.select(F.date_from_unix_date(F.col("first") * 7 - 3).alias("cohort"), "weeks_later", "users", (F.col("users") / size).alias("share"))
