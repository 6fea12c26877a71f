"""A Merkle manifest of a table: one root for all rows, and for each row the proof that it belongs there.

Rows are leaves, hashed in order within their group.  Blocks of neighbouring leaves build
their own subtrees.  Above them the blocks exchange roots as a butterfly: in each round
every block gets the roots of its siblings' subtrees, one from each of the other blocks of
an aligned group, and hashes the common parent itself.  Blocks repeat each other's hashes,
but after the last round each one has its whole upper proof, and nothing is handed down.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatt.operators.ordering import with_rank
from kilowatt.plans.storage import ensure_checkpoint_dir, join_small

#: Nodes that share a parent.
FANOUT = 2
#: Levels of the subtree that one block builds: 4096 leaves with two nodes to a parent.
LEVELS = 12
PROOF = "array<struct<left:string,right:string>>"


def row_hash(*columns: Column) -> Column:
    """SHA-256 of a row's values: each one as its length in bytes, a colon and its text; a hyphen if null."""
    texts = [x.cast("string") for x in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, x: F.sha2(F.concat(x["left"], node, x["right"]), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(x["left"], x["right"])), ""), 256)


def subtree(nodes: list[str], fanout: int, levels: int | None) -> tuple[str, list[tuple[list[str], list[str]]]]:
    """Root over ``nodes`` and, by level, what stands left and right of each node among its siblings.

    Ends after ``levels``, or at a single node if that is None.
    """
    sides = []
    while len(nodes) > 1 if levels is None else len(sides) < levels:
        runs = [nodes[k : k + fanout] for k in range(0, len(nodes), fanout)]
        places = [(run, k) for run in runs for k in range(len(run))]
        sides.append((["".join(run[:k]) for run, k in places], ["".join(run[k + 1 :]) for run, k in places]))
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0], sides


def _proofs(sides: list[tuple[list[str], list[str]]], upper: list[dict], n: int, fanout: int) -> pa.Array:
    """The proof of each of ``n`` leaves: its way through the block's levels, then the block's own proof."""
    levels = [*sides, *(([x["left"]], [x["right"]]) for x in upper)]
    left, right = (pa.array([x for level in levels for x in level[k]], pa.string()) for k in (0, 1))
    starts = np.cumsum([0, *(len(level[0]) for level in levels)])
    rows = np.arange(n)
    ways = [starts[k] + (rows // fanout**k if k < len(sides) else 0 * rows) for k in range(len(levels))]
    taken = pa.array(np.stack(ways, axis=1).ravel() if ways else np.zeros(0, np.int64))
    entries = pa.StructArray.from_arrays([left.take(taken), right.take(taken)], ["left", "right"])
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * len(levels)), entries)


def _exchange(blocks: DataFrame, unit: int, fanout: int) -> DataFrame:
    """One round: blocks whose subtrees hold ``unit`` blocks each meet their siblings' and move up to the parent.

    A sibling's root comes from the block at the same place of its subtree, or from the
    last block where the tree ends before that.
    """
    place = F.floor(F.col("block") / unit)
    first = place - place % fanout
    siblings = F.filter(F.sequence(first, first + fanout - 1), lambda x: (x != place) & (x * unit <= F.col("last")))
    asked = blocks.where(F.col("last") >= unit).select("tree", "block", "last", place.alias("place"), F.explode(siblings).alias("sibling"))
    asked = asked.withColumn("partner", F.least(F.col("block") + (F.col("sibling") - F.col("place")) * unit, "last"))
    met = asked.join(blocks.select("tree", F.col("block").alias("partner"), F.col("hash").alias("other")), ["tree", "partner"]).groupBy("tree", "block").agg(F.sort_array(F.collect_list(F.struct("sibling", "other"))).alias("_met"))
    both = blocks.join(met, ["tree", "block"], "left")

    def side(keep) -> Column:
        return F.coalesce(F.array_join(F.transform(F.filter("_met", keep), lambda x: x["other"]), ""), F.lit(""))

    step = F.struct(side(lambda x: x["sibling"] < place).alias("left"), side(lambda x: x["sibling"] > place).alias("right"))
    grows = F.col("last") >= unit
    risen = both.withColumn("_step", step)
    return risen.select(
        "tree", "block", "last",
        F.when(grows, F.sha2(F.concat("_step.left", "hash", "_step.right"), 256)).otherwise(F.col("hash")).alias("hash"),
        F.when(grows, F.array_append("upper", F.col("_step"))).otherwise(F.col("upper")).alias("upper"),
    )


def with_proofs(leaves: DataFrame, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Add ``proof`` and ``root`` to leaves (tree, position, size, hash, ...).

    Positions count from 0 within each tree of ``size`` leaves.  While a level has several
    nodes, every ``fanout`` neighbours (the last run may have fewer, even one) get a parent.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    width = fanout**levels
    leaves = leaves.withColumn("block", F.floor(F.col("position") / width))

    def ordered(rows: pa.Table) -> tuple[pa.Table, str, list]:
        rows = rows.sort_by("position")
        return rows, *subtree(rows["hash"].to_pylist(), fanout, None if rows["size"][0].as_py() <= width else levels)

    def root_of(rows: pa.Table) -> pa.Table:
        rows, root, _ = ordered(rows)
        last = (rows["size"][0].as_py() - 1) // width
        return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "last": pa.array([last]), "hash": pa.array([root])})

    narrow = leaves.select("tree", "block", "position", "size", "hash")
    blocks = narrow.groupBy("tree", "block").applyInArrow(root_of, "tree long, block long, last long, hash string")
    blocks = blocks.withColumn("upper", F.array().cast(PROOF)).checkpoint()
    most, unit = blocks.agg(F.max("last")).first()[0] or 0, 1
    while unit <= most:
        blocks = _exchange(blocks, unit, fanout).checkpoint()
        unit *= fanout

    schema = leaves.schema.simpleString()[len("struct<") : -1]

    def proved(rows: pa.Table, block: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return rows.append_column("proof", pa.array([], pa.list_(pa.struct({"left": pa.string(), "right": pa.string()})))).append_column("root", pa.array([], pa.string()))
        rows, _, sides = ordered(rows)
        found = _proofs(sides, block["upper"][0].as_py(), rows.num_rows, fanout)
        return rows.append_column("proof", found).append_column("root", pa.array([block["hash"][0].as_py()] * rows.num_rows))

    both = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
    return both.applyInArrow(proved, f"{schema},proof:{PROOF},root:string").drop("block")


def manifest(rows: DataFrame, group: str, order: str, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have their ``hash``.

    The rows of each ``group`` form a tree, ascending by ``order`` (nulls first; equal ones
    by hash).  The groups' roots, ordered by group (null first), are the leaves of another
    tree, whose root stands for the table.  A proof leads from a row to that root.  No rows
    give no rows.  Keep other columns few: they travel with the hashes.
    """
    sizes = rows.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_size"))
    trees = with_rank(sizes, ["_group"]).select("_group", "_size", (F.col("_rank") - 1).alias("_tree"), F.col("_n").alias("_trees")).checkpoint()
    numbered = join_small(rows, trees.select("_group", "_tree"), F.col(group).eqNullSafe(F.col("_group")), "inner").drop("_group")
    placed = with_rank(numbered, [order, "hash"], ["_tree"])
    leaves = placed.withColumns({"position": F.col("_rank") - 1, "size": F.col("_n"), "tree": F.col("_tree")}).drop("_rank", "_n", "_tree")
    lower = with_proofs(leaves, fanout, levels).withColumnRenamed("root", "subroot").withColumnRenamed("proof", "_lower")

    subroots = lower.where("position = 0").select("tree", "subroot")
    tops = subroots.join(trees.withColumnRenamed("_tree", "tree"), "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.col("_trees").alias("size"), F.col("subroot").alias("hash"))
    upper = with_proofs(tops, fanout, levels).select(F.col("position").alias("tree"), "root", F.col("proof").alias("_upper")).checkpoint()
    return join_small(lower, upper, "tree", "inner").withColumn("proof", F.concat("_lower", "_upper")).drop("_lower", "_upper", "tree", "position", "size")
