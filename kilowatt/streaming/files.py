"""Streams over tables of files: recording them, and noticing replaced files."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files that one micro-batch takes at most, so that a backlog arrives in parts.
FILES_PER_BATCH = 1000
SEEN = "generation int, path string, length long, modified timestamp"


def record(rows: DataFrame, root: str) -> str:
    """Append a stream's rows to the Parquet table ``root``/rows until it has caught up; return the table's path.

    Spark's file sink logs each finished batch with its files, and readers follow that log,
    so a stopped or repeated batch neither loses nor doubles rows.
    """
    path = os.path.join(root, "rows")
    query = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()
    return path


def _seen(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(SEEN).parquet(path)
    except AnalysisException as error:
        # Only a missing record means that nothing was read before; any other failure must stop the job.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SEEN)


def stream_folder(spark: SparkSession, source: str, root: str) -> str:
    """The folder under ``root`` where a stream over the files of ``source`` goes on.

    A stream takes each file once and never looks at it again.  So when a file that it has
    taken now has another size or time, the next stream starts anew in a folder of its own.
    """
    record_path = os.path.join(root, "seen")
    files = spark.read.format("binaryFile").load(source).select("path", "length", F.col("modificationTime").alias("modified"))
    seen = _seen(spark, record_path)
    generation = seen.agg(F.max("generation")).first()[0] or 0
    taken = seen.where(F.col("generation") == generation).select("path", F.col("length").alias("_length"), F.col("modified").alias("_modified"))
    both = files.join(taken, "path", "left").checkpoint()
    if not both.where("length <> _length or modified <> _modified").isEmpty():
        generation += 1
        new = both
    else:
        new = both.where("_length is null")
    new.select(F.lit(generation).alias("generation"), "path", "length", "modified").write.mode("append").parquet(record_path)
    return os.path.join(root, f"{generation:06d}")
