"""Readers of charging data delivered as CSV files in the export layouts.

* A session export with camel-case column names (``connectionTime``,
  ``kWhDelivered`` ...), read as text and mapped onto the raw session schema.
* Zone x step matrices (``occupancy``, ``price``, ``duration``, ``volume``):
  a step column, then one column per zone id.  They are unpivoted into the
  long readings table, so zone ids become values and the zone set is data,
  not schema.
* A time axis of date parts, whose first header may carry a byte-order mark.
* The zone table, the station table, and zone x zone adjacency and distance
  matrices, which become an edge list.

Numbers are cast with ``try_cast`` so bad text becomes null instead of
failing the read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatt.operators.panel import MEASURES
from kilowatt.sources.tables import CHARGE_SESSIONS

BOM = "﻿"

# Export column names and the raw session columns they fill.
SESSION_EXPORT_COLUMNS = {
    "sessionID": "session_id",
    "stationID": "station_id",
    "spaceID": "space_id",
    "site": "site",
    "siteID": "site_id",
    "clusterID": "cluster_id",
    "connectionTime": "connection_time",
    "disconnectTime": "disconnect_time",
    "doneChargingTime": "done_charging_time",
    "kWhDelivered": "kwh_delivered",
    "userID": "user_id",
    "timezone": "timezone",
    "modified_at": "modified_at",
}

# Zone table column names and the zone dimension columns they fill.
ZONE_COLUMNS = {
    "num": "seq_no",
    "grid": "zone_id",
    "count": "charger_count",
    "fast_count": "fast_count",
    "slow_count": "slow_count",
    "area": "area_km2",
    "lon": "lon",
    "la": "lat",
    "CBD": "cbd",
    "dynamic_pricing": "dynamic_pricing",
}


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header row, every column as text, a leading BOM removed from the first name."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    first = df.columns[0]
    if first.startswith(BOM):
        df = df.withColumnRenamed(first, first[len(BOM):])
    return df


def read_session_export(spark: SparkSession, path: str) -> DataFrame:
    """A session export in camel-case layout, as raw session versions.

    Without a ``modified_at`` column every row is its own single version.
    """
    text = read_text_csv(spark, path)
    cols = []
    for field in CHARGE_SESSIONS.fields:
        source = next((k for k, v in SESSION_EXPORT_COLUMNS.items() if v == field.name and k in text.columns), None)
        if source is None and field.name in text.columns:
            source = field.name
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.dataType.simpleString() == "string":
            cols.append(F.col(source).alias(field.name))
        else:
            cols.append(F.expr(f"try_cast(`{source}` AS {field.dataType.simpleString()})").alias(field.name))
    out = text.select(*cols)
    if "modified_at" not in text.columns:
        out = out.withColumn("modified_at", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return out


def read_matrix_lines(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """The header of a zone x step matrix, and its other lines with their number.

    Lines stay text: a column for each zone would make plans grow with the network.  Zone
    ids and numbers hold no commas, so quotes around them can go.
    """
    text = spark.read.text(path).select(F.translate("value", '"', "").alias("line")).where(F.trim("line") != "")
    header = text.first()["line"]
    number = F.expr("try_cast(substring_index(line, ',', 1) AS INT)")
    return header, text.where(F.col("line") != header).select(number.alias("step"), "line")


def read_wide_matrix(spark: SparkSession, path: str, measure: str) -> DataFrame:
    """One zone x step matrix as long rows (zone_id, step, measure)."""
    header, lines = read_matrix_lines(spark, path)
    width = header.count(",")
    zones, cells = (F.slice(F.split(x, ","), 2, width) for x in (F.lit(header), F.col("line")))
    long = lines.select("step", F.inline(F.arrays_zip(zones.alias("zone"), cells.alias("cell"))).alias("zone", "cell"))
    return long.select(F.expr("try_cast(zone AS BIGINT)").alias("zone_id"), "step", F.expr("try_cast(cell AS DOUBLE)").alias(measure))


class MatrixLengthError(ValueError):
    """A matrix does not have exactly one line for each line of the time axis."""


def check_matrix_lines(spark: SparkSession, folder: str, lines: int, measures=MEASURES) -> None:
    """Fail unless every matrix of ``folder`` has ``lines`` lines with a row number of their own."""
    for m in measures:
        _, text = read_matrix_lines(spark, os.path.join(folder, f"{m}.csv"))
        found = text.agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("step").alias("numbers")).first()
        if found["lines"] != lines or found["numbers"] != lines:
            raise MatrixLengthError(f"{m}.csv has {found['lines']} lines with {found['numbers']} row numbers, but the time axis has {lines} lines")


def read_zone_matrices(spark: SparkSession, folder: str, measures=MEASURES) -> DataFrame:
    """The four measure matrices of ``folder`` combined into the readings table.

    The measures are stacked and folded per (zone, step) in one aggregation
    rather than joined pairwise.  Steps count from 0 by their position, whatever
    number the files start with.
    """
    stacked = numbers = None
    for m in measures:
        _, lines = read_matrix_lines(spark, os.path.join(folder, f"{m}.csv"))
        numbers = lines.select("step") if numbers is None else numbers.union(lines.select("step"))
        long = read_wide_matrix(spark, os.path.join(folder, f"{m}.csv"), m)
        long = long.select("zone_id", "step", *[(F.col(m) if o == m else F.lit(None).cast("double")).alias(o) for o in measures])
        stacked = long if stacked is None else stacked.unionByName(long)
    readings = stacked.groupBy("zone_id", "step").agg(*[F.max(m).alias(m) for m in measures])
    # One row per step of the time axis, which the calendar bounds.
    steps = numbers.distinct().select("step", (F.row_number().over(Window.orderBy("step")) - 1).alias("_position"))
    return readings.join(F.broadcast(steps), "step").withColumn("step", F.col("_position")).select("zone_id", "step", *measures)


def read_time_axis(spark: SparkSession, path: str) -> DataFrame:
    """Date parts of each step; steps are the lines of the file, counted from 0.

    The clock may show an hour twice when daylight saving ends, so lines are not sorted by
    time.  The axis is a small dimension (one row per step), so numbering it with one
    ordered window is cheap.
    """
    text = read_text_csv(spark, path)
    parts = ["year", "month", "day", "hour", "minute", "second"]
    typed = text.select(*[F.expr(f"try_cast(`{p}` AS INT)").alias(p) for p in parts], F.monotonically_increasing_id().alias("_line"))
    return typed.select((F.row_number().over(Window.orderBy("_line")) - 1).cast("int").alias("step"), *parts)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    text = read_text_csv(spark, path)
    types = {
        "seq_no": "INT",
        "zone_id": "BIGINT",
        "charger_count": "BIGINT",
        "fast_count": "BIGINT",
        "slow_count": "BIGINT",
        "area_km2": "DOUBLE",
        "lon": "DOUBLE",
        "lat": "DOUBLE",
        "cbd": "INT",
        "dynamic_pricing": "INT",
    }
    return text.select(*[F.expr(f"try_cast(`{src}` AS {types[dst]})").alias(dst) for src, dst in ZONE_COLUMNS.items()])


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Stations with position and charger counts; ``grid`` fills the zone when present."""
    text = read_text_csv(spark, path)

    def num(name: str, kind: str) -> F.Column:
        return F.expr(f"try_cast(`{name}` AS {kind})") if name in text.columns else F.lit(None).cast(kind.lower())

    sid = num("station_id", "BIGINT") if "station_id" in text.columns else F.xxhash64(*[F.col(c) for c in text.columns])
    zone = num("grid", "BIGINT") if "grid" in text.columns else num("zone_id", "BIGINT")
    return text.select(
        sid.alias("station_id"),
        zone.alias("zone_id"),
        num("longitude", "DOUBLE").alias("longitude"),
        num("latitude", "DOUBLE").alias("latitude"),
        num("fast", "BIGINT").alias("fast"),
        num("slow", "BIGINT").alias("slow"),
        num("count", "BIGINT").alias("charger_count"),
    )


def read_zone_edges(spark: SparkSession, adjacency_path: str, distance_path: str) -> DataFrame:
    """Zone x zone adjacency and distance matrices as an edge list.

    The first column of each matrix holds the row's zone id; the other
    headers are the column zone ids.
    """

    def long(path: str, name: str) -> DataFrame:
        text = read_text_csv(spark, path)
        key, others = text.columns[0], text.columns[1:]
        return text.unpivot([key], others, "dst_zone", name).select(
            F.expr(f"try_cast(`{key}` AS BIGINT)").alias("src_zone"),
            F.expr("try_cast(dst_zone AS BIGINT)").alias("dst_zone"),
            F.col(name),
        )

    adj = long(adjacency_path, "adjacent").select("src_zone", "dst_zone", F.expr("try_cast(adjacent AS DOUBLE)").cast("int").alias("adjacent"))
    dist = long(distance_path, "distance_km").select("src_zone", "dst_zone", F.expr("try_cast(distance_km AS DOUBLE)").alias("distance_km"))
    return adj.join(dist, ["src_zone", "dst_zone"], "full_outer")
