"""Token files, the Merkle manifest and hard negatives against plain versions of what they compute.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kilowatt.llm import elias_fano, hard_negatives, merkle, token_files

TOKENIZERS = os.environ["TOKENIZER_DIR"]


@given(st.lists(st.integers(0, 2**62), max_size=700), st.integers(0, 61))
@settings(max_examples=60, deadline=None)
def test_every_ascending_number_comes_back_by_its_rank(values, shift):
    values = np.sort(np.array(values, np.int64) >> shift)
    data = b"ahead" + elias_fano.encode(values) + b"behind"
    found = elias_fano.Ascending(data, 5)
    assert data[found.end :] == b"behind"
    ranks = np.random.default_rng(0).permutation(len(values))
    assert (found.select(ranks) == values[ranks]).all()


def test_document_borders_take_few_bits():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert 8 * len(elias_fano.encode(ends)) / len(ends) < 2 + np.log2(1000) + 1.5


PIECES = ["Straße", "don't", "l'été", "<|endoftext|>", "x<|startoftext|>y", "<|ENDOFTEXT|>", "3.14,", "İstanbul", "ΣΑΣ", "été", "東京タワー", "a b", "\x1f", "🙂🙂", "...", "Wörter,", "end.)", "ſ", "µm", "ª", "į", "Į", "word!?", "A", "'s", "A's."]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_the_library_s_ids_in_order(spark, tmp_dir, name):
    draw = random.Random(3)
    texts = [None, "", "  \n", *(draw.choice(["", " ", "\t"]).join(draw.choice(PIECES) + draw.choice([" ", "\n", ""]) for _ in range(draw.randint(1, 40))) for _ in range(60)), "long " * 30_000]
    rows = [(3 * k - 50, x, "clash") for k, x in enumerate(texts)] + [(None, "no key", "clash"), (10, "a repeated key", None), (2**61, "far", None)]
    draw.shuffle(rows)
    path, tokenizer = os.path.join(tmp_dir, "ids"), os.path.join(TOKENIZERS, name)
    token_files.write_files(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5), path, tokenizer, 2, file_ids=900)
    found = sorted(token_files.read_files(spark, path).collect(), key=lambda x: x.start)
    library = token_files.load(tokenizer)[0]
    assert [x.doc_id for x in found] == sorted((x[0] for x in rows), key=lambda x: (x is not None, x))
    wanted = sorted((x[0] is not None, x[0] or 0, [*library.encode(x[1] or "", add_special_tokens=False).ids, 2]) for x in rows)
    assert sorted((x.doc_id is not None, x.doc_id or 0, np.frombuffer(x.ids, "<u4").tolist()) for x in found) == wanted
    assert [x.start for x in found] == np.cumsum([0, *(x.n_tokens for x in found)]).tolist()[:-1]
    assert len(os.listdir(path)) > 5


def test_no_documents_make_no_files_to_trip_over(spark, tmp_dir):
    path = os.path.join(tmp_dir, "ids")
    token_files.write_files(spark.createDataFrame([], "doc_id long, text string"), path, os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    assert token_files.read_files(spark, path).collect() == []


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and proofs of a small tree, each node carrying the leaves below it."""
    proofs, level = [[] for _ in nodes], [(x, [k]) for k, x in enumerate(nodes)]
    while len(level) > 1:
        runs = [level[k : k + fanout] for k in range(0, len(level), fanout)]
        for run in runs:
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proofs[leaf].append(("".join(x for x, _ in run[:k]), "".join(x for x, _ in run[k + 1 :])))
        level = [(digest(*(x for x, _ in run)), [leaf for _, below in run for leaf in below]) for run in runs]
    return level[0][0], proofs


@pytest.mark.parametrize(("fanout", "levels"), [(2, 12), (2, 1), (2, 2), (3, 1)])
def test_manifest_proves_every_row_as_a_plain_tree_does(spark, fanout, levels):
    rows = [(k, g, digest(g or "none", str(k))) for g, n in ((None, 1), ("", 2), ("a", 21), ("b", 9), ("é", 3)) for k in range(n)]
    rows += [(None, "a", digest("no id")), rows[5], rows[5]]
    random.Random(1).shuffle(rows)
    found = merkle.manifest(spark.createDataFrame(rows, "doc_id long, lang string, hash string"), "lang", "doc_id", fanout, levels)
    found = found.withColumn("folded", merkle.folded(F.col("hash"), F.col("proof"))).collect()
    order = sorted({x[1] for x in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((x for x in rows if x[1] == g), key=lambda x: (x[0] is not None, x[0] or 0, x[2])) for g in order]
    trees = [plain_tree([x[2] for x in group], fanout) for group in groups]
    root, upper = plain_tree([x for x, _ in trees], fanout)
    wanted = [(row[2], subroot, root, [*proof, *above]) for group, (subroot, proofs), above in zip(groups, trees, upper, strict=True) for row, proof in zip(group, proofs, strict=True)]
    assert sorted((x.hash, x.subroot, x.root, [tuple(y) for y in x.proof]) for x in found) == sorted(wanted)
    assert all(x.folded == root for x in found)


def test_manifest_of_no_rows_is_empty_and_hashes_tell_null_from_text(spark):
    assert merkle.manifest(spark.createDataFrame([], "doc_id long, lang string, hash string"), "lang", "doc_id").collect() == []
    rows = spark.createDataFrame([(None, "é"), ("-", None)], "a string, b string").select(merkle.row_hash(F.col("a"), F.col("b")).alias("h")).collect()
    assert [x.h for x in rows] == [digest("-2:é"), digest("1:--")]


def plain_negatives(rows: list[tuple], every: int) -> list[tuple[int, ...]]:
    known = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, v, label in rows if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)}
    found = []
    for a in known:
        if a % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(known[a][1], v, strict=False)), i, label == known[a][0]) for i, (label, v) in known.items() if i != a)
            for top, positive, _ in [x for x in scored if x[2]][:5]:
                near = [x for x in scored if not x[2] and -80 * top <= -100 * x[0] <= -100 * top][:5]
                found += [(a, positive, k + 1, i, -top, -s) for k, (s, i, _) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [1 << 17, 40])
def test_hard_negatives_match_a_full_comparison(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 3)
    draw = np.random.default_rng(5)
    near = draw.normal(size=8)
    vectors = [*(near + draw.normal(size=(150, 8)) * 0.2), *draw.integers(-1, 2, (150, 8)), *[near] * 30, np.zeros(8), np.zeros(8)]
    rows = [(k, [float(np.float32(x)) for x in v], int(draw.integers(0, 3))) for k, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1010, [None] * 8, 1), (1020, [float("nan")] * 8, 2), (1030, [float("inf")] * 8, 2), (1040, rows[0][1], None), (None, rows[0][1], 1), (1050, rows[0][1][:3], 1), (1060, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, block_rows=block_rows)
    wanted = plain_negatives(rows, 10)
    assert sorted(map(tuple, found.collect())) == wanted
    assert len(wanted) > 500


def test_repeated_vectors_count_once_and_no_rows_give_none(spark):
    rows = [(0, [1.0], 0), (0, [1.0], 0), (1, [1.0], 0), (1, [1.0], 0), (2, [0.9], 1), (2, [0.9], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert [tuple(x) for x in hard_negatives.mine(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") == 0).collect() == []
