"""Distributions of a numeric column: histograms, Gaussian KDE, box statistics.

All work is distributed: bin counts and the density sums of each grid point
are partial aggregates, and quantiles come from a range-partitioned sort rather than
from gathering a group's values into one task.

Inputs are DataFrames with the value in column ``v`` and optional group
columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatt.operators.ordering import exact_quantiles
from kilowatt.plans.storage import ensure_checkpoint_dir, join_small

SQRT_2PI = math.sqrt(2.0 * math.pi)
# Bandwidths beyond which exp(-z^2 / 2) underflows to exactly 0.0 in double precision (z > 38.6).
KERNEL_REACH = 40.0


def histogram(values: DataFrame, bins: int, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Equal-width histogram of ``v`` with ``bins`` bins, empty bins included.

    Bounds default to the data's minimum and maximum (widened by 0.5 each
    way when they are equal).  Bin b covers [lo + (b-1)w, lo + bw); the last
    bin also holds ``hi``.  ``density = n / (total * w)``.
    """
    spark = values.sparkSession
    vals = values.select(F.col("v").cast("double").alias("v")).filter(F.col("v").isNotNull())
    # One small action fetches the bounds and the count; they become literals
    # of the binning plan, so the values are scanned once more, not per field.
    st = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx"), F.count(F.lit(1)).alias("n")).first()
    if lo is None or hi is None:
        lo, hi = st["mn"], st["mx"]
        if lo is None:
            lo, hi = 0.0, 1.0
        elif lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
    lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))
    total = F.lit(int(st["n"]))
    w = (hi_c - lo_c) / F.lit(float(bins))
    first = F.floor((F.col("v") - lo_c) / w).cast("long") + F.lit(1)
    # Nudge by one where floating point put the value across an edge.
    fixed = (
        F.when(F.col("v") < lo_c + (first - F.lit(1)) * w, first - F.lit(1))
        .when(F.col("v") >= lo_c + first * w, first + F.lit(1))
        .otherwise(first)
    )
    b = F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").select("bin", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return out.select(
        "bin",
        (lo_c + (F.col("bin") - F.lit(1)) * w).alias("lo"),
        F.when(F.col("bin") == bins, hi_c).otherwise(lo_c + F.col("bin") * w).alias("hi"),
        "n",
        F.try_divide(F.col("n").cast("double"), total.cast("double") * w).alias("density"),
    )


def kernel_density(
    values: DataFrame,
    points: int,
    group_cols: Sequence[str] = (),
    pad_bandwidths: float = 0.0,
    clamp: tuple[float, float] | None = None,
) -> DataFrame:
    """Gaussian KDE of ``v`` on an even grid of ``points`` points per group.

    Bandwidth is Scott's rule, ``h = sample std * N^(-1/5)``.  The grid runs
    from min to max, padded by ``pad_bandwidths * h`` and cut to ``clamp``.
    Groups with fewer than two values or zero spread give no rows.

    Every task adds up its own values for each grid point, so only those sums
    are shuffled.  A value is paired only with the grid points within
    ``KERNEL_REACH`` bandwidths of it: further out its Gaussian term is
    below the smallest double and adds exactly zero.  The bandwidth shrinks
    as N^(-1/5), so on large tables each value touches a small part of the
    grid; points no value reaches get density 0 from the full grid.
    """
    vals = values.select(*group_cols, F.col("v").cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = vals.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("v").alias("_sd"),
        F.min("v").alias("_mn"),
        F.max("v").alias("_mx"),
    )
    h = F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("_h", h).filter((F.col("_n") >= 2) & (F.col("_h") > 0))
    lo = F.col("_mn") - F.lit(pad_bandwidths) * F.col("_h")
    hi = F.col("_mx") + F.lit(pad_bandwidths) * F.col("_h")
    if clamp is not None:
        lo = F.greatest(lo, F.lit(clamp[0]))
        hi = F.least(hi, F.lit(clamp[1]))
    stats = stats.withColumn("_lo", lo).withColumn("_hi", hi)
    if group_cols:
        keyed = join_small(vals, stats, list(group_cols), "inner")
    else:
        # A single group's statistics are one row: fetch it and use literals.
        st = stats.first()
        if st is None:
            keyed = vals.select("v", *[F.lit(None).cast("double").alias(c) for c in stats.columns]).filter(F.lit(False))
            stats = stats.sparkSession.range(0).select(*[F.lit(None).cast("double").alias(c) for c in stats.columns])
        else:
            keyed = vals.select("v", *[F.lit(st[c]).alias(c) for c in stats.columns])
            stats = stats.sparkSession.range(1).select(*[F.lit(st[c]).alias(c) for c in stats.columns])
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    reach = F.lit(KERNEL_REACH) * F.col("_h")
    first = F.greatest(F.ceil((F.col("v") - reach - F.col("_lo")) / step), F.lit(0)).cast("int")
    last = F.least(F.floor((F.col("v") + reach - F.col("_lo")) / step), F.lit(points - 1)).cast("int")
    near = (
        F.when(~(step > 0), F.sequence(F.lit(0), F.lit(points - 1)))
        .when(first <= last, F.sequence(first, last))
        .otherwise(F.array().cast("array<int>"))
    )
    x = F.col("_lo") + F.col("point") * step
    z = (x - F.col("v")) / F.col("_h")
    contrib = F.exp(F.lit(-0.5) * z * z)
    summed = keyed.withColumn("point", F.explode(near)).groupBy(*group_cols, "point").agg(F.sum(contrib).alias("_s"))
    # Every grid point of every group, from the small statistics table.
    full = stats.select(*group_cols, "_n", "_h", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = full.join(summed, [*group_cols, "point"], "left") if group_cols else full.join(summed, "point", "left")
    return out.select(
        *group_cols,
        F.col("point").cast("int").alias("point"),
        (F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))).alias("x"),
        (F.coalesce(F.col("_s"), F.lit(0.0)) / (F.col("_n") * F.col("_h") * F.lit(SQRT_2PI))).alias("density"),
    )


def box_stats(values: DataFrame, group_cols: Sequence[str] = (), whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within ``whisker`` IQR, and outlier counts."""
    vals = values.select(*group_cols, F.col("v").cast("double").alias("v")).filter(F.col("v").isNotNull())
    q = exact_quantiles(vals, "v", [0.25, 0.5, 0.75], group_cols, names=["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("_lf", F.col("q1") - F.lit(whisker) * F.col("iqr")).withColumn("_hf", F.col("q3") + F.lit(whisker) * F.col("iqr"))
    if group_cols:
        # One row per group, stored once so the size check and the join reuse it.
        ensure_checkpoint_dir(values.sparkSession)
        q = q.checkpoint(eager=True)
        joined = join_small(vals, q.select(*group_cols, "_lf", "_hf"), list(group_cols), "inner")
    else:
        s = q.select(F.struct("_lf", "_hf")).scalar()
        joined = vals.select("v", s.getField("_lf").alias("_lf"), s.getField("_hf").alias("_hf"))
    inside = (F.col("v") >= F.col("_lf")) & (F.col("v") <= F.col("_hf"))
    w = joined.groupBy(*group_cols).agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"),
    )
    if group_cols:
        out = q.join(w, list(group_cols), "inner")
    else:
        ws = w.select(F.struct("*")).scalar()
        out = q.select("*", *[ws.getField(c).alias(c) for c in ["whisker_low", "whisker_high", "outliers"]])
    return out.select(
        *group_cols,
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.col("outliers").cast("long").alias("outliers"),
    )


def as_values(df: DataFrame, value: str | Column, *group_cols: str) -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    return df.select(*group_cols, v.alias("v"))
