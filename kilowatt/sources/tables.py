"""Declared schemas and readers of the input tables.

Tables are read with the schemas below rather than inferred ones, so a
changed export fails at read time instead of producing silently different
columns.  Readers return lazy DataFrames; Catalyst prunes the columns an
operator does not use (the nested ``user_inputs`` requests are never read
unless asked for) and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_INPUT = T.StructType(
    [
        T.StructField("kwh_requested", T.DoubleType()),
        T.StructField("miles_requested", T.DoubleType()),
        T.StructField("minutes_available", T.IntegerType()),
        T.StructField("requested_departure", T.TimestampNTZType()),
        T.StructField("payment_required", T.BooleanType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

# Raw session export: one row per version of a plug-in session.  Times are
# text in mixed formats; modified_at is the UTC wall-clock time the version
# was written.
CHARGE_SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("space_id", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("cluster_id", T.StringType()),
        T.StructField("connection_time", T.StringType()),
        T.StructField("disconnect_time", T.StringType()),
        T.StructField("done_charging_time", T.StringType()),
        T.StructField("kwh_delivered", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("user_inputs", T.ArrayType(USER_INPUT)),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

# Long form of the zone x step panel: one reading per zone and step.
ZONE_READINGS = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("occupancy", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

GRID_ZONES = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("seq_no", T.IntegerType()),
        T.StructField("charger_count", T.LongType()),
        T.StructField("fast_count", T.LongType()),
        T.StructField("slow_count", T.LongType()),
        T.StructField("area_km2", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("cbd", T.IntegerType()),
        T.StructField("dynamic_pricing", T.IntegerType()),
    ]
)

CHARGER_SITES = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("zone_id", T.LongType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("fast", T.LongType()),
        T.StructField("slow", T.LongType()),
        T.StructField("charger_count", T.LongType()),
    ]
)

ZONE_LINKS = T.StructType(
    [
        T.StructField("src_zone", T.LongType()),
        T.StructField("dst_zone", T.LongType()),
        T.StructField("adjacent", T.IntegerType()),
        T.StructField("distance_km", T.DoubleType()),
    ]
)

TIME_STEPS = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("second", T.IntegerType()),
    ]
)

TARIFF_POLICIES = T.StructType(
    [
        T.StructField("policy_id", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("elasticity", T.DoubleType()),
        T.StructField("surge_bonus", T.DoubleType()),
        T.StructField("discount_bonus", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "charge_sessions": CHARGE_SESSIONS,
    "zone_readings": ZONE_READINGS,
    "grid_zones": GRID_ZONES,
    "charger_sites": CHARGER_SITES,
    "zone_links": ZONE_LINKS,
    "time_steps": TIME_STEPS,
    "tariff_policies": TARIFF_POLICIES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def table_pattern(data_dir: str, name: str) -> str:
    """A pattern that only table ``name`` matches, for streams: they take single files only by pattern, and folders too."""
    return os.path.join(data_dir, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "charge_sessions")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_readings")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_zones")


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "charger_sites")


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_links")


def read_time_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "time_steps")


def read_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tariff_policies")
