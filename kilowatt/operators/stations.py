"""How long and how heavily each charging station is occupied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.functions.expressions import MICROS_PER_HOUR, number_or_null
from kilowatt.operators.sessions import CLEAN_SESSIONS_SQL

MICROS_PER_DAY = 86_400_000_000

# Raw columns that ``station_load`` needs beside the clean ones.
STATION_NUMBERS = ["site_id", "cluster_id"]

# Mean utilization from which a station is overloaded, and up to which it is underused.
OVERLOADED, UNDERUSED = 0.8, 0.3


def occupied_time(clean: DataFrame) -> DataFrame:
    """(station_id, occupied_hours, peak_sessions): time with at least one session, and most at the same instant.

    Sessions are cut at midnight UTC, and their starts and ends become steps up and down.
    Steps at the same second are added up before any shuffle, so a day of even the busiest
    station has at most one row for each second, and its days spread over the tasks.
    """
    start, end = F.unix_micros("connect_ts"), F.unix_micros("disconnect_ts")
    day = F.lit(MICROS_PER_DAY)
    days = F.sequence(F.floor(start / day), F.floor((end - 1) / day))
    parts = clean.select("station_id", start.alias("_start"), end.alias("_end"), F.explode(days).alias("_day"))
    steps = parts.select(
        "station_id",
        "_day",
        F.inline(
            F.array(
                F.struct(F.greatest("_start", F.col("_day") * day).alias("_at"), F.lit(1).alias("_step")),
                F.struct(F.least("_end", (F.col("_day") + 1) * day).alias("_at"), F.lit(-1).alias("_step")),
            )
        ),
    )
    steps = steps.groupBy("station_id", "_day", "_at").agg(F.sum("_step").alias("_step"))
    ordered = Window.partitionBy("station_id", "_day").orderBy("_at")
    levels = steps.select("station_id", F.sum("_step").over(ordered).alias("_sessions"), (F.lead("_at").over(ordered) - F.col("_at")).alias("_lasts"))
    return levels.groupBy("station_id").agg(
        (F.sum(F.when(F.col("_sessions") > 0, F.col("_lasts")).otherwise(0)) / F.lit(MICROS_PER_HOUR)).alias("occupied_hours"),
        F.max("_sessions").alias("peak_sessions"),
    )


def station_load(clean: DataFrame) -> DataFrame:
    """Sessions, plugged and occupied hours, peak and a load label of every station.

    ``clean`` also needs the raw ``site_id`` and ``cluster_id``.  A station with several
    numbers keeps the smallest; text that is no number is null.
    """
    sums = clean.groupBy("station_id").agg(
        F.min(number_or_null("site_id")).alias("site_no"),
        F.min(number_or_null("cluster_id")).alias("cluster_no"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("session_hours").alias("plugged_hours"),
        F.avg("utilization").alias("mean_utilization"),
    )
    load = F.when(F.col("mean_utilization") >= OVERLOADED, "overloaded").when(F.col("mean_utilization") <= UNDERUSED, "underused").otherwise("normal")
    return sums.join(occupied_time(clean), "station_id").select(
        "station_id", "site_no", "cluster_no", "sessions", "plugged_hours", "occupied_hours", "peak_sessions", "mean_utilization", load.alias("load")
    )


STATION_LOAD_SQL = CLEAN_SESSIONS_SQL + """
, steps AS (
  SELECT station_id, connect_ts AS moment, 1 AS step FROM clean_sessions UNION ALL SELECT station_id, disconnect_ts, -1 FROM clean_sessions
),
summed AS (SELECT station_id, moment, sum(step) AS step FROM steps GROUP BY station_id, moment),
levels AS (
  SELECT station_id, sum(step) OVER w AS sessions, epoch_us(lead(moment) OVER w) - epoch_us(moment) AS lasts
  FROM summed WINDOW w AS (PARTITION BY station_id ORDER BY moment)
),
occupied AS (SELECT station_id, sum(lasts) FILTER (WHERE sessions > 0) / 3.6e9 AS occupied_hours, max(sessions) AS peak_sessions FROM levels GROUP BY station_id)
SELECT station_id, min(try_cast(trim(site_id) AS DOUBLE)) AS site_no, min(try_cast(trim(cluster_id) AS DOUBLE)) AS cluster_no,
       count(*) AS sessions, sum(session_hours) AS plugged_hours, any_value(occupied_hours) AS occupied_hours,
       any_value(peak_sessions) AS peak_sessions, avg(utilization) AS mean_utilization,
       CASE WHEN avg(utilization) >= 0.8 THEN 'overloaded' WHEN avg(utilization) <= 0.3 THEN 'underused' ELSE 'normal' END AS load
FROM clean_sessions JOIN occupied USING (station_id) GROUP BY station_id
"""
