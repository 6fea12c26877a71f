"""The zone x time occupancy panel.

Readings arrive as a long table, one row per zone and step, with re-sent
copies and missing measures.  The panel has exactly one row per zone and
step of the time axis, wall-clock timestamps, gap-filled measures and the
occupancy rate (occupancy over the zone's charger count).

Plan shape: readings are de-duplicated by (zone, step) with a map-side
combine, so copies of a hot zone collapse before they cross the network;
the gap fill is a window keyed by zone whose partitions hold one zone's
series (bounded by the time axis); the time axis and the zone dimension are
joined as lookups, broadcast only after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.functions.expressions import clip, is_weekend, weekday0
from kilowatt.plans.storage import join_small

MEASURES = ["occupancy", "price", "duration", "volume"]
PANEL_COLUMNS = ["zone_id", "step", "ts", "occupancy", "price", "duration", "volume", "occupancy_rate"]


class TimeAxisError(ValueError):
    """The time axis is not the steps 0..n-1, each exactly once."""


def check_time_axis(time_steps: DataFrame) -> int:
    """Validate that steps are 0..n-1 without gaps or repeats; return n."""
    s = time_steps.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("step").alias("distinct"),
        F.min("step").alias("lo"),
        F.max("step").alias("hi"),
        F.count_if(F.col("step").isNull()).alias("nulls"),
    ).first()
    rows = int(s["rows"])
    if rows == 0:
        raise TimeAxisError("the time axis is empty")
    if s["nulls"] or s["distinct"] != rows or s["lo"] != 0 or s["hi"] != rows - 1:
        raise TimeAxisError(
            f"time axis steps must be 0..n-1 once each: {rows} rows, {s['distinct']} distinct, range {s['lo']}..{s['hi']}"
        )
    return rows


def time_axis(time_steps: DataFrame) -> DataFrame:
    """Wall-clock timestamp and calendar parts of every step (fails on a bad axis)."""
    check_time_axis(time_steps)
    return timestamps(time_steps)


def timestamps(time_steps: DataFrame) -> DataFrame:
    ts = F.make_timestamp_ntz(
        F.col("year"), F.col("month"), F.col("day"), F.col("hour"), F.col("minute"), F.col("second").cast("decimal(16,6)")
    )
    return time_steps.select("step", ts.alias("ts")).select(
        "step",
        "ts",
        F.hour("ts").cast("int").alias("hour"),
        weekday0("ts").alias("day_of_week"),
        is_weekend(weekday0("ts")).alias("is_weekend"),
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per (zone, step); re-sent copies are identical, so any copy serves."""
    return readings.select("zone_id", "step", *MEASURES).dropDuplicates(["zone_id", "step"])


def dense_readings(readings: DataFrame, steps: int) -> DataFrame:
    """Every zone of the readings at every step 0..steps-1; absent readings have null measures."""
    dedup = distinct_readings(readings).filter(F.col("step").between(0, steps - 1))
    zones = readings.select("zone_id").distinct()
    skeleton = zones.select("zone_id", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step"))
    return skeleton.join(dedup, ["zone_id", "step"], "left")


def fill_gaps(series: DataFrame, measures=MEASURES, key: str = "zone_id", order: str = "step") -> DataFrame:
    """Forward fill, then backward fill, each measure within each key in ``order``.

    After the forward fill only leading nulls remain, and those take the
    first non-null value of the series, so the backward fill needs no
    second ordered pass.  A series without values stays null.
    """
    ordered = Window.partitionBy(key).orderBy(order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = series
    for m in measures:
        out = out.withColumn(m, F.coalesce(F.last(m, True).over(upto), F.first(m, True).over(whole)))
    return out


def rate_expression(occupancy: str, capacity: str) -> F.Column:
    """Occupancy over capacity clamped to [0, 1]; 0 for an unknown zone or capacity <= 0."""
    cap = F.col(capacity)
    return F.when(cap.isNull() | (cap <= 0), F.lit(0.0)).otherwise(clip(F.col(occupancy) / cap, 0.0, 1.0))


def with_capacity(df: DataFrame, zones: DataFrame) -> DataFrame:
    caps = zones.select("zone_id", F.col("charger_count").alias("capacity"))
    return join_small(df, caps, "zone_id", "left")


def occupancy_rate(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Rate of the raw (unfilled) occupancy for every distinct (zone, step) reading."""
    base = with_capacity(distinct_readings(readings).select("zone_id", "step", "occupancy"), zones)
    return base.select("zone_id", "step", "capacity", rate_expression("occupancy", "capacity").alias("occupancy_rate"))


def build_panel(readings: DataFrame, time_steps: DataFrame, zones: DataFrame) -> DataFrame:
    """The clean panel: one row per zone and step with timestamps, filled measures and rate."""
    n = check_time_axis(time_steps)
    filled = fill_gaps(dense_readings(readings, n))
    axis = timestamps(time_steps).select("step", "ts")
    with_ts = join_small(filled, axis, "step", "left")
    with_cap = with_capacity(with_ts, zones)
    return with_cap.select(
        "zone_id",
        "step",
        "ts",
        *MEASURES,
        rate_expression("occupancy", "capacity").alias("occupancy_rate"),
    )


def missing_counts(readings: DataFrame, time_steps: DataFrame) -> DataFrame:
    """Missing cells per measure before gap filling (absent readings count as missing)."""
    n = check_time_axis(time_steps)
    dense = dense_readings(readings, n)
    counts = dense.agg(
        F.count(F.lit(1)).alias("cells"),
        *[F.count_if(F.col(m).isNull()).alias(m) for m in MEASURES],
    )
    return counts.unpivot(["cells"], MEASURES, "measure", "missing").select(
        "measure", F.col("cells").cast("long").alias("cells"), F.col("missing").cast("long").alias("missing")
    )


# DuckDB statement of the panel, used to check the Spark operators.  The
# fill takes the last earlier value, else the first value of the series.
def _fill_sql(m: str) -> str:
    return f"coalesce(last_value({m} IGNORE NULLS) OVER upto, first_value({m} IGNORE NULLS) OVER whole) AS {m}"


PANEL_SQL = f"""
WITH axis AS (
  SELECT step, make_timestamp(year, month, day, hour, minute, second) AS ts FROM time_steps
),
zone_ids AS (SELECT DISTINCT zone_id FROM zone_readings),
readings AS (SELECT DISTINCT ON (zone_id, step) * FROM zone_readings),
dense AS (
  SELECT z.zone_id, a.step, a.ts, r.occupancy, r.price, r.duration, r.volume
  FROM zone_ids z CROSS JOIN axis a LEFT JOIN readings r ON r.zone_id = z.zone_id AND r.step = a.step
),
filled AS (
  SELECT zone_id, step, ts, {_fill_sql('occupancy')}, {_fill_sql('price')}, {_fill_sql('duration')}, {_fill_sql('volume')}
  FROM dense
  WINDOW upto AS (PARTITION BY zone_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         whole AS (PARTITION BY zone_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
panel AS (
  SELECT f.zone_id, f.step, f.ts, f.occupancy, f.price, f.duration, f.volume,
         CASE WHEN g.charger_count IS NULL OR g.charger_count <= 0 THEN 0.0
              WHEN f.occupancy IS NULL THEN NULL
              ELSE least(greatest(f.occupancy / g.charger_count, 0.0), 1.0) END AS occupancy_rate
  FROM filled f LEFT JOIN grid_zones g ON g.zone_id = f.zone_id
)
"""

PANEL_INGEST_SQL = PANEL_SQL + "SELECT * FROM panel"

PANEL_TIME_AXIS_SQL = """
SELECT step, make_timestamp(year, month, day, hour, minute, second) AS ts, hour,
       isodow(make_timestamp(year, month, day, hour, minute, second)) - 1 AS day_of_week,
       CASE WHEN isodow(make_timestamp(year, month, day, hour, minute, second)) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM time_steps
"""

FILL_PANEL_GAPS_SQL = f"""
WITH readings AS (SELECT DISTINCT ON (zone_id, step) zone_id, step, occupancy, price, duration, volume FROM zone_readings)
SELECT zone_id, step, {_fill_sql('occupancy')}, {_fill_sql('price')}, {_fill_sql('duration')}, {_fill_sql('volume')}
FROM readings
WINDOW upto AS (PARTITION BY zone_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       whole AS (PARTITION BY zone_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

OCCUPANCY_RATE_SQL = """
WITH readings AS (SELECT DISTINCT ON (zone_id, step) zone_id, step, occupancy FROM zone_readings)
SELECT r.zone_id, r.step, g.charger_count AS capacity,
       CASE WHEN g.charger_count IS NULL OR g.charger_count <= 0 THEN 0.0
            WHEN r.occupancy IS NULL THEN NULL
            ELSE least(greatest(r.occupancy / g.charger_count, 0.0), 1.0) END AS occupancy_rate
FROM readings r LEFT JOIN grid_zones g ON g.zone_id = r.zone_id
"""

PANEL_MISSING_COUNTS_SQL = """
WITH zone_ids AS (SELECT DISTINCT zone_id FROM zone_readings),
readings AS (SELECT DISTINCT ON (zone_id, step) * FROM zone_readings),
dense AS (
  SELECT r.occupancy, r.price, r.duration, r.volume
  FROM zone_ids z CROSS JOIN time_steps t LEFT JOIN readings r ON r.zone_id = z.zone_id AND r.step = t.step
)
SELECT 'occupancy' AS measure, count(*) AS cells, count(*) FILTER (WHERE occupancy IS NULL) AS missing FROM dense
UNION ALL SELECT 'price', count(*), count(*) FILTER (WHERE price IS NULL) FROM dense
UNION ALL SELECT 'duration', count(*), count(*) FILTER (WHERE duration IS NULL) FROM dense
UNION ALL SELECT 'volume', count(*), count(*) FILTER (WHERE volume IS NULL) FROM dense
"""
