"""Writers of output tables.

Writes overwrite their target, so a job rerun after a failure leaves the
same table as an uninterrupted run: Spark's commit protocol publishes
files only when every task has finished.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> str:
    """Overwrite ``path`` with ``df``; Parquet by default, CSV with a header row on request."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_ordered(df: DataFrame, path: str, keys: Sequence[str]) -> str:
    """Overwrite ``path`` with a report in the order of ``keys``, across its files and within each."""
    return write_table(df.orderBy(*keys), path)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    return spark.read.format(fmt).load(path)


def _file_system(spark: SparkSession, path: str):
    """The path and the file system it lies in, as Spark's own writers reach them."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def write_json_file(spark: SparkSession, record: dict, path: str) -> str:
    """Write one JSON object as a single file, in place of an older one."""
    target, files = _file_system(spark, path)
    out = files.create(target, True)
    try:
        out.write(bytearray(json.dumps(record, default=str, sort_keys=True).encode() + b"\n"))
    finally:
        out.close()
    return path


def count_tables(spark: SparkSession, folder: str) -> int:
    """Tables written into ``folder``, each a folder of its own; 0 if there is no such folder."""
    target, files = _file_system(spark, folder)
    return sum(x.isDirectory() for x in files.listStatus(target)) if files.exists(target) else 0
