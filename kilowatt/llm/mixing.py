"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  A document's expected number of copies is
its source's target over the source's size; whole copies are certain.  For the
rest, documents are ranked by the odds of a random number over the odds of their
remaining share, and the first in that order fill what the certain copies leave
of the target.  The random number is a hash of the document, so reruns agree.

The place where a source's order is cut comes from word counts in narrow bins of
the ranking; only the bin that holds the cut is ordered row by row, so that no
source, however large, is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatt.llm.tables import read_table
from kilowatt.plans.storage import ensure_checkpoint_dir, join_small

WEIGHTS = (5.0, 2.0, 1.0)
SHARE, MOST_COPIES = 1.5, 2
BINS = 1 << 14
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text; none where it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, limit: int = MOST_COPIES) -> DataFrame:
    """Target of each source of (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` of all sizes by them.  No target exceeds ``limit`` times its
    source's size; what is cut off goes to the others by weight.  The shared
    level is the highest that any number of full sources leaves.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full = Window.orderBy(F.col("_full") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, everything = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_full").over(before), F.lit(0))) / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    return (
        sizes.withColumns({"_weight": weight, "_full": limit * F.col("source_size")})
        .withColumn("_level", level)
        .withColumn("target", F.least(F.col("_full").cast("double"), F.max("_level").over(everything) * F.col("_weight")))
        .select("source", "source_size", "target")
    )


def _plan(sized: DataFrame, weights: Sequence[float], share: float, limit: int) -> DataFrame:
    """By source: its size, target, certain copies, and where its ranking is cut for one copy more."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")).where("source_size > 0"), weights, share, limit)
    copies = F.col("target") / F.col("source_size")
    targets = targets.withColumns({"certain": F.floor(copies), "chance": copies % 1}).checkpoint()

    left = targets.where("chance > 0").select(F.col("source").alias("_source"), "chance", (F.col("target") - F.col("certain") * F.col("source_size")).alias("left"))
    ranked = join_small(sized, left, F.col("source").eqNullSafe(F.col("_source")), "inner").withColumn("rank", _rank(F.col("random"), F.col("chance"), F.col("preference"))).withColumn("bin", _bin(F.col("rank")))
    so_far = Window.partitionBy("source").orderBy("bin")
    bins = ranked.groupBy("source", "bin", "left").agg(F.sum("size").alias("words")).withColumn("before", F.sum("words").over(so_far) - F.col("words"))
    cut_bins = bins.where("before <= left and before + words > left").select(F.col("source").alias("_cut_source"), F.col("bin").alias("cut_bin"), "before")
    same = F.col("source").eqNullSafe(F.col("_cut_source"))
    rows = join_small(ranked, cut_bins, same & (F.col("bin") == F.col("cut_bin")), "inner")
    until = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    # the last document belongs to the sample if at least half of it fits
    fits = F.when(F.col("until") - F.col("size") / 2 <= F.col("left"), F.col("rank"))
    cuts = rows.withColumn("until", until).groupBy("_cut_source", "cut_bin").agg(F.max(fits).alias("cut"))
    return targets.join(cuts, same, "left").drop("_cut_source").checkpoint()


def _rank(random: Column, chance: Column, preference: Column) -> Column:
    """Odds of the random number over the odds of being taken, brought between 0 and 1."""
    taken = F.greatest(F.least(chance * preference, F.lit(1 - 1e-9)), F.lit(1e-9))
    odds = random / (1 - random) * (1 - taken) / taken
    return odds / (1 + odds)


def _bin(rank: Column) -> Column:
    return F.least(F.floor(rank * BINS), F.lit(BINS - 1))


def mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, limit: int = MOST_COPIES,
    preference: Column | None = None, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 11,
) -> DataFrame:
    """Add size, source_size, target and copies (0 to ``limit``) to every document.

    Size is the text's number of words, none where it is null.  Null is a source
    of its own; a source without words has target 0 and its documents no copies.
    ``preference`` (positive, 1 by default) multiplies a document's chance of one
    copy more than its certain ones.  Equal rows are taken or left together.
    Other columns stay; columns with the added names are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # 53 bits of a hash make a number between 0 and 1, both excluded
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 11) + 0.5) / float(1 << 53)
    facts = {"source": F.col(source), "size": word_count(text), "random": random, "preference": (F.lit(1.0) if preference is None else preference).cast("double")}
    sized = docs.select(*(x.alias(name) for name, x in facts.items())).where("size > 0").checkpoint()
    plan = _plan(sized, weights, share, limit)
    plan = plan.select(*(F.col(x).alias(f"_plan_{x}") for x in plan.columns))

    docs = docs.drop("size", "source_size", "target", "copies")
    rows = join_small(docs, plan, F.col(source).eqNullSafe(F.col("_plan_source")))
    rank = _rank(random, F.col("_plan_chance"), facts["preference"])
    first = F.coalesce(_bin(rank) < F.col("_plan_cut_bin"), F.lit(True)) | F.coalesce(rank <= F.col("_plan_cut"), F.lit(False))
    copies = F.col("_plan_certain") + F.when((F.col("_plan_chance") > 0) & first, 1).otherwise(0)
    added = {
        "size": facts["size"], "source_size": F.coalesce("_plan_source_size", F.lit(0)),
        "target": F.coalesce("_plan_target", F.lit(0.0)), "copies": F.coalesce(copies, F.lit(0)).cast("int"),
    }
    return rows.select(*docs.columns, *(x.alias(name) for name, x in added.items()))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it has copies, with its own columns."""
    copies = mix(docs, **options).where("copies > 0")
    return copies.select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that the mix takes, repeats counted, beside its source's size and target."""
    docs = mix(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return docs.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
