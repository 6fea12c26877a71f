"""Where jobs keep intermediate and output tables, and size-checked broadcasts.

Jobs cut long lineages with ``DataFrame.checkpoint`` into the folder the
cluster names in ``spark.checkpoint.dir``.  Output tables go to the folder
named by the ``kilowatt.output.dir`` setting, or beside the checkpoints
when it is unset.  Only when Spark runs in local mode and no checkpoint
folder is configured does the library create a scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "kilowatt.output.dir"
# Largest row count of a side that a join may broadcast without further checks.
BROADCAST_ROW_LIMIT = 2_000_000


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a scratch one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kilowatt-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder for output tables: ``kilowatt.output.dir`` or beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if shared:
        # Spark adds a random folder for each session; outputs must be found again by the next one.
        return shared.rstrip("/") + "/kilowatt-tables"
    return ensure_checkpoint_dir(spark).rstrip("/") + "-tables"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the output root."""
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def job_dir(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder for job ``name`` over input folder ``source``.

    Rerunning a job over the same input writes to the same folder, and
    overwriting there leaves the same table as an uninterrupted run.
    """
    address = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(address.encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), name, digest)


def run_dir(spark: SparkSession, name: str, source: str) -> str:
    """A new folder for one run of job ``name`` over ``source``.

    Results of earlier runs stay readable.  Folder names start with the time of
    the run, so the latest one sorts last under ``job_dir``.
    """
    return os.path.join(job_dir(spark, name, source), f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting it only if its row count is within ``limit``.

    Beyond the limit Spark picks a shuffle join (and adaptive execution may
    still broadcast at run time).
    """
    if small.count() <= limit:
        small = F.broadcast(small)
    return big.join(small, on, how)
