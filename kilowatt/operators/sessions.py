"""Cleaning of raw charging-session exports.

A raw export holds one row per *version* of a session: re-sent copies and
later corrections share a ``session_id``.  Cleaning keeps the newest version
of each session, parses its times, derives durations, utilization and
baseline revenue, and keeps sessions lasting strictly between 0 and 48
hours.  Rejected sessions keep a reason so they can be reviewed.

The shuffle keyed by ``session_id`` is the only wide step; ids are hashes,
so no key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.config import DEFAULT_CLEANING, CleaningParams
from kilowatt.functions.expressions import (
    clip,
    hours_between,
    is_weekend,
    nan_to_null,
    strip_label,
    usage_period,
    utc_date,
    utc_hour,
    utc_hour_key,
    utc_weekday,
)
from kilowatt.functions.timeparse import parse_export_time

CLEAN_COLUMNS = [
    "session_id",
    "station_id",
    "site_label",
    "user_id",
    "connect_ts",
    "disconnect_ts",
    "done_ts",
    "kwh",
    "session_hours",
    "charging_hours",
    "idle_hours",
    "utilization",
    "revenue",
]

QUARANTINE_COLUMNS = ["session_id", "modified_at", "reason", "connection_time", "disconnect_time", "session_hours"]

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def utc_wall_to_instant(c) -> F.Column:
    """Read a wall-clock (timestamp_ntz) value as UTC and return the instant.

    The text form with a Z suffix names the instant outright. Going through the
    session's own time zone would merge the hour that repeats in autumn.
    """
    return F.concat(F.col(c) if isinstance(c, str) else c, F.lit("Z")).cast("timestamp")


def session_versions(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Typed versions: parsed times, the version stamp as an instant, raw energy, and ``extra`` columns as they are."""
    return raw.select(
        "session_id",
        utc_wall_to_instant(F.col("modified_at")).alias("modified_at"),
        "station_id",
        "site",
        "user_id",
        "connection_time",
        "disconnect_time",
        parse_export_time("connection_time").alias("connect_ts"),
        parse_export_time("disconnect_time").alias("disconnect_ts"),
        parse_export_time("done_charging_time").alias("done_ts"),
        "kwh_delivered",
        *extra,
    )


def parse_session_times(raw: DataFrame) -> DataFrame:
    """The three session times of every distinct version, parsed to UTC instants."""
    return (
        session_versions(raw)
        .select("session_id", "modified_at", "connect_ts", "disconnect_ts", "done_ts")
        .dropDuplicates(["session_id", "modified_at"])
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Keep the newest version of each session (copies share a stamp and are identical)."""
    w = Window.partitionBy("session_id").orderBy(F.col("modified_at").desc())
    return versions.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def assess(latest: DataFrame, params: CleaningParams = DEFAULT_CLEANING) -> DataFrame:
    """Derive the session measures and a ``status``: ok, missing_time or bad_duration."""
    session_h = hours_between("connect_ts", "disconnect_ts")
    charging_h = hours_between("connect_ts", F.coalesce("done_ts", "disconnect_ts"))
    kwh = F.coalesce(nan_to_null("kwh_delivered"), F.lit(0.0))
    missing = F.col("connect_ts").isNull() | F.col("disconnect_ts").isNull()
    valid = (F.col("session_hours") > F.lit(params.min_session_hours)) & (
        F.col("session_hours") < F.lit(params.max_session_hours)
    )
    return (
        latest.withColumn("session_hours", session_h)
        .withColumn("charging_hours", charging_h)
        .withColumn("kwh", kwh)
        .withColumn(
            "status",
            F.when(missing, F.lit("missing_time")).when(valid, F.lit("ok")).otherwise(F.lit("bad_duration")),
        )
    )


def clean_projection(params: CleaningParams = DEFAULT_CLEANING) -> list[F.Column]:
    """The clean-session columns computed from an assessed version."""
    idle = F.greatest(F.col("session_hours") - F.col("charging_hours"), F.lit(0.0))
    util = F.when(
        F.col("session_hours") > 0, clip(F.col("charging_hours") / F.col("session_hours"), 0.0, 1.0)
    ).otherwise(F.lit(0.0))
    return [
        F.col("session_id"),
        F.col("station_id"),
        F.coalesce(strip_label("site"), F.lit("unknown")).alias("site_label"),
        F.col("user_id"),
        F.col("connect_ts"),
        F.col("disconnect_ts"),
        F.col("done_ts"),
        F.col("kwh"),
        F.col("session_hours"),
        F.col("charging_hours"),
        idle.alias("idle_hours"),
        util.alias("utilization"),
        (F.col("kwh") * F.lit(params.flat_price)).alias("revenue"),
    ]


def finish_clean(assessed: DataFrame, params: CleaningParams = DEFAULT_CLEANING, extra: Sequence[str] = ()) -> DataFrame:
    """Clean-session columns of the rows whose status is ok."""
    return assessed.filter(F.col("status") == "ok").select(*clean_projection(params), *extra)


STATE_COLUMNS = ["session_id", "modified_at", "status", *[c for c in CLEAN_COLUMNS if c != "session_id"]]


def version_states(assessed: DataFrame, params: CleaningParams = DEFAULT_CLEANING) -> DataFrame:
    """Each assessed version with its status and clean columns, for keyed merges.

    Rejected versions are kept (as tombstones) so a later merge knows the
    session's newest stamp and removes any older clean row.
    """
    cols = clean_projection(params)
    return assessed.select(cols[0], "modified_at", "status", *cols[1:])


def newest_state(states: DataFrame) -> DataFrame:
    """Keep the newest state per session (equal stamps are copies)."""
    return latest_versions(states)


def clean_from_states(states: DataFrame) -> DataFrame:
    return states.filter(F.col("status") == "ok").select(*CLEAN_COLUMNS)


def finish_quarantine(assessed: DataFrame) -> DataFrame:
    """Rejected sessions with the reason and the raw time text."""
    bad = assessed.filter(F.col("status") != "ok")
    return bad.select(
        "session_id",
        "modified_at",
        F.col("status").alias("reason"),
        "connection_time",
        "disconnect_time",
        F.when(F.col("status") == "missing_time", F.lit(None).cast("double"))
        .otherwise(F.col("session_hours"))
        .alias("session_hours"),
    )


def without_accepted_text(versions: DataFrame, params: CleaningParams = DEFAULT_CLEANING) -> DataFrame:
    """Versions with the raw time text of rejected ones only; for the others it is null.

    Only the quarantine table shows that text, and it is a wide part of each row.
    """
    text = {c: F.when(F.col("status") != "ok", F.col(c)) for c in ("connection_time", "disconnect_time")}
    return assess(versions, params).withColumns(text).select(*versions.columns)


def assessed_sessions(
    raw: DataFrame, params: CleaningParams = DEFAULT_CLEANING, extra: Sequence[str] = (), accepted_text: bool = True
) -> DataFrame:
    """The newest version of each session with its measures and status.

    Without ``accepted_text``, accepted sessions lose their raw time text before the shuffle.
    """
    versions = session_versions(raw, extra)
    if not accepted_text:
        versions = without_accepted_text(versions, params)
    return assess(latest_versions(versions), params)


def clean_sessions(raw: DataFrame, params: CleaningParams = DEFAULT_CLEANING, extra: Sequence[str] = ()) -> DataFrame:
    """One clean, typed row per valid session of a raw export, with ``extra`` columns of its newest version."""
    return finish_clean(assessed_sessions(raw, params, extra), params, extra)


def quarantined_sessions(raw: DataFrame, params: CleaningParams = DEFAULT_CLEANING) -> DataFrame:
    """One row per session that cleaning rejects, with the reason."""
    return finish_quarantine(assessed_sessions(raw, params, accepted_text=False))


def cleaning_audit(raw: DataFrame, params: CleaningParams = DEFAULT_CLEANING) -> DataFrame:
    """Rows read, distinct sessions, and how many were dropped or kept."""
    read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
    statuses = assessed_sessions(raw, params).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("status") == "missing_time").alias("dropped_missing_time"),
        F.count_if(F.col("status") == "bad_duration").alias("dropped_duration"),
        F.count_if(F.col("status") == "ok").alias("kept"),
    )
    return read.select(
        F.col("rows_read").cast("long"),
        statuses.select(F.struct("*")).scalar().alias("_s"),
    ).select(
        "rows_read",
        F.col("_s.sessions").cast("long").alias("sessions"),
        F.col("_s.dropped_missing_time").cast("long").alias("dropped_missing_time"),
        F.col("_s.dropped_duration").cast("long").alias("dropped_duration"),
        F.col("_s.kept").cast("long").alias("kept"),
    )


def with_calendar(clean: DataFrame) -> DataFrame:
    """Add UTC calendar parts and the usage period of the connect time."""
    return (
        clean.withColumn("hour", utc_hour("connect_ts"))
        .withColumn("day_of_week", utc_weekday("connect_ts"))
        .withColumn("date", utc_date("connect_ts"))
        .withColumn("day_name", F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.col("day_of_week") + 1))
        .withColumn("is_weekend", is_weekend("day_of_week"))
        .withColumn("month", F.month("date").cast("int"))
        .withColumn("week", F.weekofyear("date").cast("int"))
        .withColumn("period", usage_period("hour"))
    )


def session_calendar(clean: DataFrame) -> DataFrame:
    return with_calendar(clean).select(
        "session_id", "hour", "day_of_week", "day_name", "is_weekend", "month", "date", "week", "period"
    )


def with_queue_proxy(clean: DataFrame) -> DataFrame:
    """Count clean sessions starting at the same station in the same UTC clock hour.

    The counts are a map-side-combined aggregate, so even a station-hour
    holding a large share of sessions is summed before any shuffle; they are
    joined back on (station, hour), where adaptive execution can split a
    skewed key across tasks.
    """
    hour_bucket = F.floor(F.unix_seconds("connect_ts") / F.lit(3600))
    keyed = clean.withColumn("_hour", hour_bucket)
    counts = keyed.groupBy("station_id", "_hour").agg(F.count(F.lit(1)).alias("queue_length_proxy"))
    joined = keyed.join(counts, ["station_id", "_hour"], "inner").drop("_hour")
    return joined.withColumn("station_hour_key", F.concat(F.col("station_id"), F.lit("_"), utc_hour_key("connect_ts")))


def queue_length_proxy(clean: DataFrame) -> DataFrame:
    return with_queue_proxy(clean).select("session_id", "station_hour_key", "queue_length_proxy")


def distinct_sites(clean: DataFrame) -> DataFrame:
    return clean.groupBy("site_label").agg(F.count(F.lit(1)).alias("sessions"))


# DuckDB statement of session cleaning, used to check the Spark operators.
# Times are naive UTC timestamps; ``clean_sessions`` is the last view.
def _parse_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[A-Za-z]{{3}}, \\d{{2}} [A-Za-z]{{3}} \\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} GMT') "
        f"THEN try_strptime(substr({col}, 6, 20), '%d %b %Y %H:%M:%S') "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}[+-]\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime(substr({col}, 1, 19), '%Y-%m-%dT%H:%M:%S') "
        f"- to_minutes(CAST((CASE WHEN substr({col}, 20, 1) = '-' THEN -1 ELSE 1 END) "
        f"* (CAST(substr({col}, 21, 2) AS INTEGER) * 60 + CAST(substr({col}, 24, 2) AS INTEGER)) AS BIGINT)) END"
    )


SQL_WHITESPACE = r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CLEAN_SESSIONS_SQL = f"""
WITH versions AS (
  SELECT session_id, modified_at, station_id, site, user_id, connection_time, disconnect_time, kwh_delivered,
         site_id, cluster_id, timezone, user_inputs,
         {_parse_sql('connection_time')} AS connect_ts,
         {_parse_sql('disconnect_time')} AS disconnect_ts,
         {_parse_sql('done_charging_time')} AS done_ts
  FROM charge_sessions
),
latest AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY modified_at DESC) = 1
),
assessed AS (
  SELECT *,
         (epoch_us(disconnect_ts) - epoch_us(connect_ts)) / 3.6e9 AS session_hours,
         (epoch_us(coalesce(done_ts, disconnect_ts)) - epoch_us(connect_ts)) / 3.6e9 AS charging_hours,
         coalesce(CASE WHEN isnan(kwh_delivered) THEN NULL ELSE kwh_delivered END, 0.0) AS kwh,
         CASE WHEN connect_ts IS NULL OR disconnect_ts IS NULL THEN 'missing_time'
              WHEN (epoch_us(disconnect_ts) - epoch_us(connect_ts)) / 3.6e9 > 0
               AND (epoch_us(disconnect_ts) - epoch_us(connect_ts)) / 3.6e9 < 48 THEN 'ok'
              ELSE 'bad_duration' END AS status
  FROM latest
),
clean_sessions AS (
  SELECT session_id, station_id,
         coalesce(lower(regexp_replace(site, '^{SQL_WHITESPACE}+|{SQL_WHITESPACE}+$', '', 'g')), 'unknown') AS site_label,
         user_id, connect_ts, disconnect_ts, done_ts, kwh, session_hours, charging_hours,
         greatest(session_hours - charging_hours, 0.0) AS idle_hours,
         CASE WHEN session_hours > 0 THEN least(greatest(charging_hours / session_hours, 0.0), 1.0) ELSE 0.0 END AS utilization,
         kwh * 15.0 AS revenue,
         hour(connect_ts) AS hour, isodow(connect_ts) - 1 AS day_of_week, CAST(connect_ts AS DATE) AS date,
         week(connect_ts) AS week, month(connect_ts) AS month, site_id, cluster_id, timezone, user_inputs, modified_at
  FROM assessed WHERE status = 'ok'
)
"""

SESSION_INGEST_SQL = CLEAN_SESSIONS_SQL + """
SELECT session_id, station_id, site_label, user_id, connect_ts, disconnect_ts, done_ts, kwh, session_hours,
       charging_hours, idle_hours, utilization, revenue FROM clean_sessions
"""

PARSE_SESSION_TIMES_SQL = f"""
SELECT DISTINCT session_id, modified_at,
       {_parse_sql('connection_time')} AS connect_ts,
       {_parse_sql('disconnect_time')} AS disconnect_ts,
       {_parse_sql('done_charging_time')} AS done_ts
FROM charge_sessions
"""

CLEANING_AUDIT_SQL = CLEAN_SESSIONS_SQL + """
SELECT (SELECT count(*) FROM charge_sessions) AS rows_read, count(*) AS sessions,
       count(*) FILTER (WHERE status = 'missing_time') AS dropped_missing_time,
       count(*) FILTER (WHERE status = 'bad_duration') AS dropped_duration,
       count(*) FILTER (WHERE status = 'ok') AS kept
FROM assessed
"""

SESSION_QUARANTINE_SQL = CLEAN_SESSIONS_SQL + """
SELECT session_id, modified_at, status AS reason, connection_time, disconnect_time,
       CASE WHEN status = 'missing_time' THEN NULL ELSE session_hours END AS session_hours
FROM assessed WHERE status <> 'ok'
"""

SESSION_CALENDAR_SQL = CLEAN_SESSIONS_SQL + """
SELECT session_id, hour, day_of_week, dayname(connect_ts) AS day_name,
       CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend, month, date, week,
       CASE WHEN hour BETWEEN 7 AND 10 OR hour BETWEEN 17 AND 20 THEN 'peak'
            WHEN hour BETWEEN 11 AND 16 THEN 'shoulder' ELSE 'off-peak' END AS period
FROM clean_sessions
"""

QUEUE_LENGTH_PROXY_SQL = CLEAN_SESSIONS_SQL + """
SELECT session_id, station_id || '_' || strftime(connect_ts, '%Y-%m-%d_%H') AS station_hour_key,
       count(*) OVER (PARTITION BY station_id, date_trunc('hour', connect_ts)) AS queue_length_proxy
FROM clean_sessions
"""

DISTINCT_SITES_SQL = CLEAN_SESSIONS_SQL + """
SELECT site_label, count(*) AS sessions FROM clean_sessions GROUP BY site_label
"""
