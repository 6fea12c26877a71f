"""Training tables for demand forecasting.

Session features need the previous session's energy in *global* connect-time
order and a chronological split of all sessions.  ``ordering.in_time_order``
gives both without sorting the table or sending all sessions to one task.

Zone features are lags and a trailing mean within each zone's series, a
window keyed by zone whose partitions are bounded by the time axis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.functions.expressions import is_weekend, utc_date, utc_hour, utc_weekday, weekday0
from kilowatt.operators.ordering import in_time_order
from kilowatt.operators.panel_reports import keep_zones, top_zones
from kilowatt.operators.panel import PANEL_SQL
from kilowatt.operators.sessions import CLEAN_SESSIONS_SQL, with_queue_proxy

SESSION_FEATURES = ["hour", "day_of_week", "is_weekend", "month", "kwh_lag1", "queue_length_proxy"]
ZONE_LAGS = [1, 2, 3, 6, 12]
ZONE_FEATURES = [f"lag_{k}" for k in ZONE_LAGS] + ["rolling_mean_12", "hour", "day_of_week", "is_weekend"]

def previous_session_energy(clean: DataFrame) -> DataFrame:
    """Energy of the session just before each one, across the whole network."""
    rows = clean.select("session_id", "connect_ts", "kwh")
    return in_time_order(rows, "connect_ts", "session_id", "kwh", "kwh_lag1").select("session_id", "connect_ts", "kwh_lag1")


def session_features(clean: DataFrame, train_share: float = 0.8, extra: Sequence[str] = ()) -> DataFrame:
    """Six features and the utilization label per clean session, with a chronological split and ``extra`` columns of the session.

    Clean sessions have all other values, so only the very first one, which has no previous
    energy, is left out; the first ``train_share`` of the rest are training rows.
    """
    names = ["session_id", "connect_ts", "kwh", "utilization", "queue_length_proxy"]
    base = with_queue_proxy(clean).select(*names, *[c for c in extra if c not in names])
    rows = in_time_order(base, "connect_ts", "session_id", "kwh", "kwh_lag1").where("_rank > 1")
    return rows.select(
        "session_id",
        utc_hour("connect_ts").alias("hour"),
        utc_weekday("connect_ts").alias("day_of_week"),
        is_weekend(utc_weekday("connect_ts")).alias("is_weekend"),
        F.month(utc_date("connect_ts")).cast("int").alias("month"),
        "kwh_lag1",
        "queue_length_proxy",
        F.col("utilization").alias("label"),
        is_training_row(train_share).alias("is_train"),
        *extra,
    )


def is_training_row(train_share: float) -> F.Column:
    """Whether a session ranked by ``in_time_order`` is among the first ``train_share`` of all after the very first one."""
    return F.col("_rank") - 1 <= F.floor((F.col("_n") - 1).cast("double") * F.lit(train_share))


def zone_features(panel: DataFrame, k: int = 20, train_share: float = 0.8) -> DataFrame:
    """Lagged rates, trailing mean and calendar parts for the k busiest zones, split per zone."""
    rows = keep_zones(panel, top_zones(panel, k, "occupancy")).select("zone_id", "step", "ts", "occupancy_rate")
    w = Window.partitionBy("zone_id").orderBy("step")
    trailing = w.rowsBetween(-12, -1)
    out = rows
    for lag in ZONE_LAGS:
        out = out.withColumn(f"lag_{lag}", F.lag("occupancy_rate", lag).over(w))
    out = out.withColumn(
        "rolling_mean_12",
        F.when(F.count("occupancy_rate").over(trailing) == 12, F.avg("occupancy_rate").over(trailing)),
    )
    out = (
        out.withColumn("hour", F.hour("ts").cast("int"))
        .withColumn("day_of_week", weekday0("ts"))
        .withColumn("is_weekend", is_weekend(weekday0("ts")))
        .withColumn("label", F.col("occupancy_rate"))
    )
    out = out.dropna(subset=[*ZONE_FEATURES, "label"])
    zone = Window.partitionBy("zone_id")
    out = out.withColumn("_rn", F.row_number().over(w)).withColumn("_m", F.count(F.lit(1)).over(zone))
    out = out.withColumn("is_train", F.col("_rn") <= F.floor(F.col("_m").cast("double") * F.lit(train_share)))
    return out.select("zone_id", "step", "ts", *ZONE_FEATURES, "label", "is_train")


def next_step_features(panel: DataFrame, time_axis: DataFrame) -> DataFrame:
    """The features of the first step after the panel, one row for each zone that has all of them.

    The step follows the last one at the spacing of the last two.  A zone's rates of the
    last steps take the places that they will have as lags then.
    """
    ends = time_axis.orderBy(F.desc("step")).limit(2).agg(F.max("step").alias("last"), F.max_by("ts", "step").alias("end"), F.min_by("ts", "step").alias("before"), F.count(F.lit(1)).alias("n"))
    found = ends.select("last", F.when(F.col("n") == 2, F.col("end") + (F.col("end") - F.col("before"))).alias("ts")).first()
    step, ts = found["last"] + 1, F.lit(found["ts"] and str(found["ts"])).cast("timestamp_ntz")
    recent = panel.where(F.col("step") >= step - max(ZONE_LAGS))
    lags = [F.max(F.when(F.col("step") == step - k, F.col("occupancy_rate"))).alias(f"lag_{k}") for k in ZONE_LAGS]
    mean = F.when(F.count("occupancy_rate") == 12, F.avg("occupancy_rate")).alias("rolling_mean_12")
    rows = recent.groupBy("zone_id").agg(*lags, mean).withColumns({"step": F.lit(step), "ts": ts})
    dated = rows.withColumns({"hour": F.hour("ts").cast("int"), "day_of_week": weekday0("ts"), "is_weekend": is_weekend(weekday0("ts"))})
    return dated.dropna(subset=ZONE_FEATURES).select("zone_id", "step", "ts", *ZONE_FEATURES)


# DuckDB statements of the feature tables, used to check the Spark operators
# (a plain global window states the order these operators distribute).
PREVIOUS_SESSION_ENERGY_SQL = CLEAN_SESSIONS_SQL + """
SELECT session_id, connect_ts, lag(kwh) OVER (ORDER BY connect_ts, session_id) AS kwh_lag1 FROM clean_sessions
"""

SESSION_FEATURES_SQL = CLEAN_SESSIONS_SQL + """
, f AS (
  SELECT session_id, connect_ts, hour, day_of_week, CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend, month,
         lag(kwh) OVER (ORDER BY connect_ts, session_id) AS kwh_lag1,
         count(*) OVER (PARTITION BY station_id, date_trunc('hour', connect_ts)) AS queue_length_proxy,
         utilization AS label
  FROM clean_sessions
),
kept AS (SELECT * FROM f WHERE kwh_lag1 IS NOT NULL)
SELECT session_id, hour, day_of_week, is_weekend, month, kwh_lag1, queue_length_proxy, label,
       row_number() OVER (ORDER BY connect_ts, session_id) <= floor(0.8 * count(*) OVER ()) AS is_train
FROM kept
"""

ZONE_FEATURES_SQL = PANEL_SQL + """
, top AS (
  SELECT zone_id FROM (SELECT zone_id, sum(occupancy) AS total FROM panel GROUP BY zone_id)
  ORDER BY total DESC NULLS LAST, zone_id LIMIT 20
),
f AS (
  SELECT zone_id, step,
         lag(occupancy_rate, 1) OVER w AS lag_1, lag(occupancy_rate, 2) OVER w AS lag_2, lag(occupancy_rate, 3) OVER w AS lag_3,
         lag(occupancy_rate, 6) OVER w AS lag_6, lag(occupancy_rate, 12) OVER w AS lag_12,
         CASE WHEN count(occupancy_rate) OVER t = 12 THEN avg(occupancy_rate) OVER t END AS rolling_mean_12,
         hour(ts) AS hour, isodow(ts) - 1 AS day_of_week, CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         occupancy_rate AS label
  FROM panel WHERE zone_id IN (SELECT zone_id FROM top)
  WINDOW w AS (PARTITION BY zone_id ORDER BY step), t AS (PARTITION BY zone_id ORDER BY step ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
),
kept AS (
  SELECT * FROM f WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND lag_6 IS NOT NULL
    AND lag_12 IS NOT NULL AND rolling_mean_12 IS NOT NULL AND label IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY step) <= floor(0.8 * count(*) OVER (PARTITION BY zone_id)) AS is_train
FROM kept
"""

NEXT_STEP_FEATURES_SQL = PANEL_SQL + """
, ends AS (SELECT max(step) AS last, max(ts) + (max(ts) - (SELECT ts FROM axis ORDER BY step DESC LIMIT 1 OFFSET 1)) AS ts FROM axis),
f AS (
  SELECT p.zone_id, e.last + 1 AS step, e.ts, max(occupancy_rate) FILTER (WHERE p.step = e.last) AS lag_1,
         max(occupancy_rate) FILTER (WHERE p.step = e.last - 1) AS lag_2, max(occupancy_rate) FILTER (WHERE p.step = e.last - 2) AS lag_3,
         max(occupancy_rate) FILTER (WHERE p.step = e.last - 5) AS lag_6, max(occupancy_rate) FILTER (WHERE p.step = e.last - 11) AS lag_12,
         avg(occupancy_rate) FILTER (WHERE p.step > e.last - 12) AS rolling_mean_12
  FROM panel p, ends e GROUP BY p.zone_id, e.last, e.ts
)
SELECT *, hour(ts) AS hour, isodow(ts) - 1 AS day_of_week, CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM f WHERE lag_12 IS NOT NULL AND rolling_mean_12 IS NOT NULL
"""
