"""Service-monitoring queries over request logs, scrape samples and health probes.

* ``proxy_requests``: access log; lines sharing a ``request_id`` are one request.
* ``scrape_samples``: ``up`` samples per (job, instance); repeated rows count once,
  samples are used in ``ts`` order whatever their arrival order.
* ``health_probes``: load-balancer checks per server; repeated rows count once,
  probes with a lost (NULL) result are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import events
from tessera.sources.tables import read_table

SERIES = ["job", "instance"]
ALERT_JOB = "services"


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "proxy_requests")


def service_samples(spark: SparkSession, data_dir: str, job: str = ALERT_JOB) -> DataFrame:
    """Distinct samples of one job (the filter reaches the Parquet scan).

    Copies are collapsed by a partially aggregated de-duplication before the
    per-series shuffle, so heavily repeated rows never gather in one task.
    """
    return (read_table(spark, data_dir, "scrape_samples")
            .where(F.col("job") == F.lit(job))
            .select("job", "instance", "ts", "up")
            .dropDuplicates(["job", "instance", "ts"]))


def usable_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct probes with a known result (copies collapsed map-side before any per-server shuffle)."""
    return (read_table(spark, data_dir, "health_probes")
            .where(F.col("ok").isNotNull())
            .select("backend", "server", "ts", "ok")
            .dropDuplicates(["server", "ts"]))


def running_hit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter value each request sees after its own increment, over the whole log."""
    reqs = _requests(spark, data_dir).select("request_id", "ts")
    return events.running_count(reqs, "request_id", ["ts"], [], "hits").select("request_id", "ts", "hits")


def running_hit_count_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-page counter (page = path before '?'); the hot '/' page is spread over many tasks."""
    reqs = _requests(spark, data_dir).select("request_id", events.page_of(F.col("path")).alias("page"), "ts")
    return (events.running_count(reqs, "request_id", ["ts"], ["page"], "hits")
            .select("request_id", "page", "ts", "hits"))


def sustained_down_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert state of every 'services' sample: inactive, pending (< 5 min down) or firing."""
    states = events.down_runs(service_samples(spark, data_dir), SERIES)
    return states.select("job", "instance", "ts", "up", "state")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every down run that fired: run_start, fired_at, last_down, down_samples."""
    states = events.down_runs(service_samples(spark, data_dir), SERIES)
    return events.alert_episodes(states, SERIES).select(
        "job", "instance", "run_start", "fired_at", "last_down", "down_samples")


def backend_health_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """up/down state of each server after every probe (fall 2, rise 1)."""
    return events.health_states(usable_probes(spark, data_dir), ["server"]).select(
        "backend", "server", "ts", "ok", "state")


def server_down_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period a server was marked down, with the probe times that began and ended it."""
    return events.down_periods(usable_probes(spark, data_dir), ["server"], extra=["backend"]).select(
        "backend", "server", "down_at", "up_at", "failed_probes")


def traffic_stats_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and bytes per (backend, server) with the server's share of its backend's sessions."""
    return events.traffic_stats(_requests(spark, data_dir), ["backend", "server"], ["backend"],
                                "sessions", "share_sessions")


def backend_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and bytes per backend with its share of all incoming bytes."""
    return events.traffic_stats(_requests(spark, data_dir), ["backend"], [], "bytes_in", "share_in")


def target_availability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time up, down and unknown of every scrape target of any job, and its outages of 5 minutes or more."""
    samples = read_table(spark, data_dir, "scrape_samples").select(*SERIES, "ts", "up").dropDuplicates([*SERIES, "ts"])
    return events.availability(samples, SERIES)


# Fall, rise and initial state: as configured today, slower to react, at the first failure, and down until proven up.
HEALTH_CHECK_SETTINGS = [(2, 1, "up"), (3, 2, "up"), (1, 1, "up"), (2, 1, "down")]


def health_check_settings_job(spark: SparkSession, data_dir: str,
                              settings: list[tuple[int, int, str]] = HEALTH_CHECK_SETTINGS) -> DataFrame:
    """Replay all probes under several health-check settings and compare how often and how long servers are down."""
    return events.replay_health_checks(usable_probes(spark, data_dir), settings)


MINUTE_US = 60 * 1_000_000
# Name, scrape job (None: every one), time to hold and longest gap between samples (None: no limit).
ALERT_RULES = [("InstanceDown", ALERT_JOB, 5 * MINUTE_US, None), ("AnyDown", None, 5 * MINUTE_US, 2 * MINUTE_US),
               ("AnyDownLong", None, 15 * MINUTE_US, 2 * MINUTE_US)]


def alert_rules_job(spark: SparkSession, data_dir: str,
                    rules: list[tuple[str, str | None, int, int | None]] = ALERT_RULES) -> DataFrame:
    """Every alert that each of some rules would have fired on the recorded samples, and what ended it."""
    samples = read_table(spark, data_dir, "scrape_samples").select(*SERIES, "ts", "up").dropDuplicates([*SERIES, "ts"])
    found = [events.alerts_with_end(samples if job is None else samples.where(F.col("job") == job), SERIES, hold_us=hold, max_gap_us=gap)
             .select(F.lit(name).alias("rule"), *SERIES, "run_start", "fired_at", "last_down", "down_samples", "ended_by")
             for name, job, hold, gap in rules]
    return reduce(DataFrame.unionAll, found)


def backend_capacity_job(spark: SparkSession, data_dir: str, settings: dict[str, tuple[int, int, str]] | None = None,
                         usual: tuple[int, int, str] = (3, 2, "down")) -> DataFrame:
    """How many servers of each backend were watched and up at every moment, under health-check settings of its own."""
    return events.backend_capacity(usable_probes(spark, data_dir), settings or {"files": (2, 1, "up")}, usual)


def outage_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What server outages cost: requests and failures in every down period against the backend's usual failure share."""
    requests = _requests(spark, data_dir).select("request_id", "backend", "ts", "status").dropDuplicates(["request_id"])
    return events.outage_impact(server_down_periods(spark, data_dir), requests)


# DuckDB statements over the same tables that state what the queries return.
RUNNING_HIT_COUNT_SQL = """
SELECT request_id, ts, row_number() OVER (ORDER BY ts, request_id) AS hits
FROM (SELECT DISTINCT request_id, ts FROM proxy_requests)
"""

RUNNING_HIT_COUNT_BY_PATH_SQL = """
SELECT request_id, page, ts, row_number() OVER (PARTITION BY page ORDER BY ts, request_id) AS hits
FROM (SELECT DISTINCT request_id, split_part(path, '?', 1) AS page, ts FROM proxy_requests)
"""

_STATES_SQL = """
WITH s AS (SELECT DISTINCT job, instance, ts, up FROM scrape_samples WHERE job = 'services'),
     r AS (SELECT *, coalesce(up < 1, false) AS d,
                  sum(CASE WHEN coalesce(up < 1, false) THEN 0 ELSE 1 END)
                      OVER (PARTITION BY job, instance ORDER BY ts) AS run FROM s),
     st AS (SELECT *, CASE WHEN d THEN min(ts) FILTER (WHERE d) OVER (PARTITION BY job, instance, run) END
                      AS run_start FROM r)
SELECT *, CASE WHEN NOT d THEN 'inactive'
               WHEN epoch_us(ts) - epoch_us(run_start) >= 300000000 THEN 'firing'
               ELSE 'pending' END AS state
FROM st
"""

SUSTAINED_DOWN_ALERTS_SQL = f"SELECT job, instance, ts, up, state FROM ({_STATES_SQL})"

ALERT_EPISODES_SQL = f"""
SELECT job, instance, min(run_start) AS run_start, min(ts) FILTER (WHERE state = 'firing') AS fired_at,
       max(ts) AS last_down, count(*) AS down_samples
FROM ({_STATES_SQL}) WHERE d
GROUP BY job, instance, run
HAVING count(*) FILTER (WHERE state = 'firing') > 0
"""

_PROBES_SQL = """
SELECT DISTINCT backend, server, ts, ok FROM health_probes WHERE ok IS NOT NULL
"""

BACKEND_HEALTH_STATES_SQL = f"""
SELECT backend, server, ts, ok,
       CASE WHEN NOT ok AND lag(ok) OVER (PARTITION BY server ORDER BY ts) = false THEN 'down' ELSE 'up' END
           AS state
FROM ({_PROBES_SQL})
"""

SERVER_DOWN_PERIODS_SQL = f"""
WITH p AS (SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY server ORDER BY ts) AS grp
           FROM ({_PROBES_SQL})),
     f AS (SELECT *, row_number() OVER (PARTITION BY server, grp ORDER BY ts) AS nth FROM p WHERE NOT ok),
     runs AS (SELECT backend, server, grp, min(ts) FILTER (WHERE nth = 2) AS down_at, count(*) AS failed_probes
              FROM f GROUP BY backend, server, grp HAVING count(*) >= 2)
SELECT r.backend, r.server, r.down_at,
       (SELECT min(ts) FROM p WHERE p.server = r.server AND p.grp = r.grp + 1 AND p.ok) AS up_at,
       r.failed_probes
FROM runs r
"""

_REQUESTS_SQL = "SELECT DISTINCT ON (request_id) * FROM proxy_requests"

TRAFFIC_STATS_BY_SERVER_SQL = f"""
SELECT backend, server, count(*) AS sessions, CAST(sum(bytes_in) AS BIGINT) AS bytes_in,
       CAST(coalesce(sum(bytes_out), 0) AS BIGINT) AS bytes_out,
       count(*) / sum(count(*)) OVER (PARTITION BY backend) AS share_sessions
FROM ({_REQUESTS_SQL}) GROUP BY backend, server
"""

BACKEND_TRAFFIC_REPORT_SQL = f"""
SELECT backend, count(*) AS sessions, CAST(sum(bytes_in) AS BIGINT) AS bytes_in,
       CAST(coalesce(sum(bytes_out), 0) AS BIGINT) AS bytes_out,
       CASE WHEN sum(sum(bytes_in)) OVER () <> 0 THEN sum(bytes_in) / sum(sum(bytes_in)) OVER () END AS share_in
FROM ({_REQUESTS_SQL}) GROUP BY backend
"""

HEALTH_STATES_STREAM_SQL = f"""
WITH s AS ({BACKEND_HEALTH_STATES_SQL}),
     c AS (SELECT *, lag(state) OVER (PARTITION BY server ORDER BY ts) AS prev_state FROM s)
SELECT backend, server, count(*) AS probes,
       count(*) FILTER (WHERE state = 'down' AND coalesce(prev_state, 'up') = 'up') AS down_episodes,
       arg_max(state, ts) AS last_state, max(ts) AS last_ts
FROM c GROUP BY backend, server
"""

HIT_COUNTER_STREAM_SQL = """
SELECT split_part(path, '?', 1) AS page, count(DISTINCT request_id) AS hits FROM proxy_requests GROUP BY 1
"""

OUTAGE_IMPACT_SQL = f"""
WITH d AS ({SERVER_DOWN_PERIODS_SQL}), q AS ({_REQUESTS_SQL}),
     hit AS (SELECT d.server, d.down_at, q.request_id, q.backend, q.status
             FROM d JOIN q ON q.backend = d.backend AND q.ts >= d.down_at AND (d.up_at IS NULL OR q.ts < d.up_at)),
     usual AS (SELECT backend, avg(CASE WHEN status >= 500 THEN 1.0 ELSE 0.0 END) AS share FROM q
               WHERE request_id NOT IN (SELECT request_id FROM hit) GROUP BY backend)
SELECT d.backend, d.server, d.down_at, d.up_at,
       (SELECT count(*) FROM hit h WHERE h.server = d.server AND h.down_at = d.down_at) AS requests,
       (SELECT count(*) FROM hit h WHERE h.server = d.server AND h.down_at = d.down_at AND h.status >= 500) AS failed,
       u.share AS usual_failed_share
FROM d LEFT JOIN usual u ON u.backend = d.backend
"""

# Read as text, since DuckDB rules NaN out by the column's smallest and largest value.
TARGET_AVAILABILITY_SQL = """
WITH s AS (SELECT DISTINCT ON (job, instance, ts) job, instance, ts,
                  CASE WHEN up IS NULL OR CAST(up AS VARCHAR) = 'nan' THEN 'unknown' WHEN up >= 1 THEN 'up' ELSE 'down' END AS state
           FROM scrape_samples),
     g AS (SELECT *, lag(state) OVER w AS prev, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap FROM s
           WINDOW w AS (PARTITION BY job, instance ORDER BY ts)),
     r AS (SELECT *, sum(CASE WHEN state = 'down' AND prev = 'down' AND gap <= 300000000 THEN 0 ELSE 1 END)
                     OVER (PARTITION BY job, instance ORDER BY ts) AS run FROM g),
     o AS (SELECT job, instance, count(*) AS outages
           FROM (SELECT job, instance FROM r WHERE state = 'down' GROUP BY job, instance, run
                 HAVING epoch_us(max(ts)) - epoch_us(min(ts)) >= 300000000) GROUP BY job, instance),
     t AS (SELECT job, instance, min(ts) AS first_ts, max(ts) AS last_ts,
                  coalesce(sum(least(gap, 300000000)) FILTER (WHERE prev = 'up'), 0) / 1e6 AS up_seconds,
                  coalesce(sum(least(gap, 300000000)) FILTER (WHERE prev = 'down'), 0) / 1e6 AS down_seconds,
                  coalesce(sum(gap), 0) / 1e6 AS seconds
           FROM g GROUP BY job, instance)
SELECT job, instance, first_ts, last_ts, up_seconds, down_seconds, seconds - up_seconds - down_seconds AS unknown_seconds,
       CASE WHEN up_seconds + down_seconds > 0 THEN up_seconds / (up_seconds + down_seconds) END AS availability,
       coalesce(outages, 0) AS outages
FROM t LEFT JOIN o USING (job, instance)
"""

TRAFFIC_WINDOWS_STREAM_SQL = f"""
SELECT backend, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS sessions,
       CAST(sum(bytes_in) AS BIGINT) AS bytes_in, CAST(coalesce(sum(bytes_out), 0) AS BIGINT) AS bytes_out,
       count(*) FILTER (WHERE status >= 500) AS failed, max(duration_ms) AS slowest_ms
FROM ({_REQUESTS_SQL}) GROUP BY ALL
"""

CLIENT_VISITS_STREAM_SQL = f"""
WITH q AS (SELECT *, split_part(path, '?', 1) AS page, epoch_us(ts) AS us FROM ({_REQUESTS_SQL})),
     g AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY client_ip ORDER BY ts, request_id) <= 1800000000
                          THEN 0 ELSE 1 END AS starts FROM q),
     v AS (SELECT *, sum(starts) OVER (PARTITION BY client_ip ORDER BY ts, request_id) AS visit FROM g)
SELECT client_ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS requests, count(DISTINCT page) AS pages,
       max(page) FILTER (WHERE starts = 1) AS first_page, count(*) FILTER (WHERE status >= 500) AS failed
FROM v GROUP BY client_ip, visit
"""

def alert_rules_sql(rules: list[tuple[str, str | None, int, int | None]] = ALERT_RULES) -> str:
    """The DuckDB statement for ``rules``."""
    listed = ", ".join(f"('{name}', {'NULL' if job is None else repr(job)}, {hold}, {gap or 'NULL'})" for name, job, hold, gap in rules)
    return f"""
WITH s AS (SELECT DISTINCT ON (job, instance, ts) job, instance, ts, epoch_us(ts) AS us, CAST(up AS VARCHAR) = 'nan' AS stale,
                  CAST(up AS VARCHAR) <> 'nan' AND up < 1 AS down FROM scrape_samples),
     r AS (SELECT * FROM s JOIN (VALUES {listed}) AS rules(rule, only_job, hold, max_gap) ON only_job IS NULL OR job = only_job),
     n AS (SELECT *, lag(down) OVER w AS prev, us - lag(us) OVER w AS gap, lead(us) OVER w AS next_us, lead(stale) OVER w AS next_stale
           FROM r WINDOW w AS (PARTITION BY rule, job, instance ORDER BY ts)),
     g AS (SELECT *, sum(CASE WHEN down AND prev AND (max_gap IS NULL OR gap <= max_gap) THEN 0 ELSE 1 END)
                     OVER (PARTITION BY rule, job, instance ORDER BY ts) AS run FROM n),
     e AS (SELECT rule, job, instance, run, any_value(hold) AS hold, any_value(max_gap) AS max_gap, min(ts) AS run_start, max(ts) AS last_down,
                  count(*) AS down_samples, max(us) AS last_us, arg_max(next_us, us) AS next_us, arg_max(next_stale, us) AS next_stale,
                  min(us) AS first_us
           FROM g WHERE down GROUP BY rule, job, instance, run)
SELECT rule, job, instance, run_start,
       (SELECT min(ts) FROM g WHERE g.rule = e.rule AND g.job = e.job AND g.instance = e.instance AND g.run = e.run
                                AND g.us - e.first_us >= e.hold) AS fired_at,
       last_down, down_samples,
       CASE WHEN next_us IS NULL THEN 'end' WHEN next_us - last_us > max_gap THEN 'gap' WHEN next_stale THEN 'stale' ELSE 'recovery' END AS ended_by
FROM e WHERE last_us - first_us >= hold
"""


ALERT_RULES_SQL = alert_rules_sql()
