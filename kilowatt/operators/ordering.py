"""Global order without a single-partition window.

``Window.orderBy`` with no ``partitionBy`` moves every row into one task.
These helpers give the same answers - a row's position in a total order, the
previous row's value, exact order statistics - while the data stays spread
over all tasks:

1. ``lay_out`` range-partitions the rows on the ordering key (Spark samples
   the key to cut balanced ranges, so a hot value or a busy day does not
   make a hot task), sorts each partition and tags each row with its block
   (partition number, ascending with the key) and its position in the block.
   The result is checkpointed to the session's checkpoint folder so that
   block numbers and positions stay fixed even if tasks are re-run.
2. A block table with one row per (block, group) - at most the number of
   partitions times the number of groups - gives each block its offset, and
   is joined back.

Group columns must have low cardinality (such as a usage period); order
columns should end with a unique tie-breaker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.plans.storage import BROADCAST_ROW_LIMIT, ensure_checkpoint_dir, join_small

BLOCK = "_block"
POS = "_pos"


def lay_out(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Range-partition, sort and tag rows with ``_block`` and ``_pos``; materialized."""
    keys = [*group_cols, *order_cols]
    ensure_checkpoint_dir(df.sparkSession)
    laid = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(BLOCK, F.spark_partition_id())
        .withColumn(POS, F.monotonically_increasing_id())
    )
    return laid.checkpoint(eager=True)


def block_table(laid: DataFrame, group_cols: Sequence[str] = (), kept: Column | None = None) -> DataFrame:
    """Per (block, group): rows, first position, offset of earlier blocks and group total.

    With ``kept`` only rows where it is true are counted in ``_bn``,
    ``_offset`` and ``_n``.
    """
    counted = F.lit(1) if kept is None else kept.cast("int")
    blocks = laid.groupBy(BLOCK, *group_cols).agg(
        F.sum(counted).cast("long").alias("_bn"), F.min(POS).alias("_first")
    )
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    earlier = by_group.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn("_offset", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).cast("long")).withColumn(
        "_n", F.sum("_bn").over(by_group).cast("long")
    )


def attach_blocks(laid: DataFrame, blocks: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Join the block table back to the rows (broadcast when it is small)."""
    b = blocks.select(*[F.col(c).alias(f"_b{c}") for c in blocks.columns])
    cond = laid[BLOCK] == b[f"_b{BLOCK}"]
    for g in group_cols:
        cond = cond & laid[g].eqNullSafe(b[f"_b{g}"])
    joined = join_small(laid, b, cond, "inner")
    for c in blocks.columns:
        if c not in (BLOCK, *group_cols):
            joined = joined.withColumnRenamed(f"_b{c}", c)
    return joined.drop(*[f"_b{c}" for c in (BLOCK, *group_cols)])


def with_rank(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``_rank`` (1-based position in ``order_cols`` order within the group) and ``_n``."""
    laid = lay_out(df, order_cols, group_cols)
    blocks = block_table(laid, group_cols)
    out = attach_blocks(laid, blocks, group_cols)
    return out.withColumn("_rank", F.col("_offset") + F.col(POS) - F.col("_first") + F.lit(1)).drop(
        "_bn", "_first", "_offset", BLOCK, POS
    )


# Rows of the same minute are ordered inside one task.
SPAN_SECONDS = 60


def in_time_order(rows: DataFrame, time: str, tie: str, value: str, previous: str, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Add ``previous`` (``value`` of the row just before, null for the first), ``_rank`` (from 1) and ``_n`` (all rows).

    Rows are ordered by ``time``, then ``tie``, over the whole table without sorting it:
    only rows of one short span meet in a task.  A table with one row for each span that
    has rows, which the calendar bounds, carries the last value and the running count from
    span to span.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keyed = rows.withColumn("_span", F.floor(F.unix_seconds(time) / F.lit(span_seconds)))
    spans = keyed.groupBy("_span").agg(F.count(F.lit(1)).alias("_rows"), F.max_by(value, F.struct(time, tie)).alias("_last"))
    by_span = Window.orderBy("_span")
    earlier = by_span.rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(
        "_span",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.lag("_last").over(by_span).alias("_carried"),
        F.sum("_rows").over(Window.partitionBy()).alias("_n"),
    ).checkpoint()
    inside = Window.partitionBy("_span").orderBy(time, tie)
    place = F.row_number().over(inside)
    placed = keyed.withColumns({"_place": place, "_within": F.lag(value).over(inside)})
    joined = join_small(placed, carried, "_span", "inner")
    return joined.withColumns({previous: F.when(F.col("_place") == 1, F.col("_carried")).otherwise(F.col("_within")), "_rank": F.col("_before") + F.col("_place")}).drop(
        "_span", "_place", "_within", "_before", "_carried"
    )


# Value bins of the first counting pass of ``exact_quantiles``.
QUANTILE_BINS = 4096
# A wanted bin with at most this many rows is ranked inside one task.
RANK_IN_TASK_ROWS = 2_000_000


def _on_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, small: bool) -> DataFrame:
    """Join ``right`` to ``left`` on ``keys`` with null-safe equality; broadcast it when ``small``."""
    r = right.select(*[F.col(c).alias(f"_r{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r{k}"])
        cond = c if cond is None else (cond & c)
    joined = left.join(F.broadcast(r) if small else r, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_r{k}" for k in keys])


def _value_bin(bins: int) -> Column:
    """Bin of ``_v`` in sort order: -inf, ``bins`` equal-width finite bins, +inf, NaN."""
    v, lo, hi = F.col("_v"), F.col("_mn"), F.col("_mx")
    # Halves keep the span finite even for values near the double range.
    share = (v / 2 - lo / 2) / (hi / 2 - lo / 2)
    finite = F.least(F.greatest(F.floor(share * F.lit(bins)), F.lit(0)), F.lit(bins - 1)) + F.lit(1)
    return (
        F.when(F.isnan(v), F.lit(bins + 2))
        .when(v == F.lit(float("inf")), F.lit(bins + 1))
        .when(v == F.lit(float("-inf")), F.lit(0))
        .when(hi > lo, finite)
        .otherwise(F.lit(1))
        .cast("int")
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    bins: int = QUANTILE_BINS,
) -> DataFrame:
    """Exact quantiles with linear interpolation (position p * (n - 1) from 0).

    Returns one row per group with ``n`` and one column per probability.

    The values are never sorted as a whole.  They are checkpointed as one
    narrow column, counted in ``bins`` equal-width bins per group (a partial
    aggregate), and a running count over the small bin table tells which
    bin holds each wanted rank.  A bin whose values are all equal answers
    directly - so a value repeated by a large share of rows costs nothing
    more.  Only the few other wanted bins are ranked: inside one task per
    bin while the largest holds at most ``RANK_IN_TASK_ROWS`` rows (checked
    on the bin table), otherwise range-partitioned on (value, row id) so
    even a large bin is split across tasks.
    """
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    groups = list(group_cols)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    vals = (
        df.select(*groups, F.col(value_col).cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull())
        .withColumn("_tie", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    finite = ~F.isnan("_v") & (F.abs("_v") != F.lit(float("inf")))
    stats = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("long").alias("_n"),
        F.min(F.when(finite, F.col("_v"))).alias("_mn"),
        F.max(F.when(finite, F.col("_v"))).alias("_mx"),
    )
    # Wanted 1-based ranks: floor(p (n - 1)) + 1 and the next one (capped at n).
    wanted = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - F.lit(1)).cast("double")
        lo = (F.floor(pos) + F.lit(1)).cast("long")
        hi = F.least(lo + F.lit(1), F.col("_n"))
        frac = pos - F.floor(pos)
        wanted.append(F.struct(F.lit(i).alias("q"), F.lit(0).alias("side"), lo.alias("r"), frac.alias("f")))
        wanted.append(F.struct(F.lit(i).alias("q"), F.lit(1).alias("side"), hi.alias("r"), frac.alias("f")))
    if groups:
        stats = stats.withColumn("_want", F.array(*wanted))
        # The tables joined below hold at most 2 * len(probs) rows per group,
        # so one check of the group count bounds every broadcast.
        most = BROADCAST_ROW_LIMIT // max(2 * len(probs), 1)
        small = stats.limit(most + 1).count() <= most
        keyed = _on_groups(vals, stats.select(*groups, "_mn", "_mx"), groups, "inner", small)
    else:
        # One group: its statistics come back as literals.
        small = True
        st = stats.first()
        n = int(st["_n"]) if st is not None else 0
        lits = {"_n": F.lit(n).cast("long"), "_mn": F.lit(st and st["_mn"]).cast("double"), "_mx": F.lit(st and st["_mx"]).cast("double")}
        keyed = vals.select("*", lits["_mn"].alias("_mn"), lits["_mx"].alias("_mx"))
    binned = keyed.withColumn("_bin", _value_bin(bins)).drop("_mn", "_mx")
    counts = binned.groupBy(*groups, "_bin").agg(
        F.count(F.lit(1)).cast("long").alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    before = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)).cast("long"))
    # Each bin keeps the wanted ranks that fall inside it, as local ranks.
    if groups:
        with_want = _on_groups(counts, stats.select(*groups, "_n", "_want"), groups, "inner", small)
    else:
        with_want = counts.withColumn("_n", lits["_n"]).withColumn("_want", F.array(*wanted))
    inside = F.filter("_want", lambda t: (t["r"] > F.col("_before")) & (t["r"] <= F.col("_before") + F.col("_c")))
    hits = with_want.select(*groups, "_bin", "_n", "_c", "_lo", "_hi", "_before", F.explode(inside).alias("_t")).select(
        *groups,
        "_bin",
        "_n",
        "_c",
        F.col("_t.q").alias("_q"),
        F.col("_t.side").alias("_side"),
        (F.col("_t.r") - F.col("_before")).alias("_local"),
        F.col("_t.f").alias("_f"),
        "_lo",
        "_hi",
    )
    # Bins holding a single distinct value answer without ranking.
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    direct = hits.filter(same).select(*groups, "_n", "_q", "_side", "_f", F.col("_lo").alias("_val"))
    spread = hits.filter(~same)
    biggest = spread.agg(F.max("_c")).first()[0]
    if biggest is None:
        return _assemble(direct, groups, names)
    to_rank = _on_groups(binned, spread.select(*groups, "_bin").distinct(), [*groups, "_bin"], "left_semi", small)
    if biggest <= RANK_IN_TASK_ROWS:
        in_bin = Window.partitionBy(*groups, "_bin").orderBy("_v")
        ranked = to_rank.select(*groups, "_bin", "_v", F.row_number().over(in_bin).cast("long").alias("_rank"))
    else:
        ranked = with_rank(to_rank, ["_v", "_tie"], [*groups, "_bin"]).select(*groups, "_bin", "_rank", "_v")
    looked = _on_groups(
        ranked.withColumnRenamed("_rank", "_local"),
        spread.select(*groups, "_bin", "_local", "_n", "_q", "_side", "_f"),
        [*groups, "_bin", "_local"],
        "inner",
        small,
    )
    return _assemble(direct.unionByName(looked.select(*groups, "_n", "_q", "_side", "_f", F.col("_v").alias("_val"))), groups, names)


def _assemble(picked: DataFrame, groups: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per group: ``n`` and each quantile interpolated between its two ranks."""
    aggs = [F.max("_n").alias("n")]
    for i, name in enumerate(names):
        mine = F.col("_q") == F.lit(i)
        aggs.append(F.max(F.when(mine & (F.col("_side") == 0), F.col("_val"))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(mine & (F.col("_side") == 1), F.col("_val"))).alias(f"_{name}_hi"))
        aggs.append(F.max(F.when(mine, F.col("_f"))).alias(f"_{name}_f"))
    g = picked.groupBy(*groups).agg(*aggs)
    outs = [*groups, "n"]
    for name in names:
        lo, hi, fr = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        outs.append(F.when(fr == 0, lo).otherwise(lo + fr * (hi - lo)).alias(name))
    return g.select(*outs)
