"""Byte-level BPE: texts to token ids and back.

Long texts are cut into overlapping chunks that are encoded in parallel.  The
split pattern always breaks where white space follows another character, so the
pre-tokens of two neighbouring chunks agree from the first such place in their
overlap on; there the pieces are stitched together.  A text with an overlap that
has no such place is encoded in one go.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.llm.long_texts import CHUNK_CHARS, by_chunks
from kilowatt.llm.tables import read_table

#: How the rank files split a text before merging; published with them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OVERLAP_CHARS = 1024
#: Unicode's white space, which the pattern's \s stands for.
WHITE_SPACE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RESYNC = re.compile(f"(?<=[^{WHITE_SPACE}])[{WHITE_SPACE}]")
#: The library's pattern matcher runs out of stack on runs of white space far longer than this.
LONG_RUN = re.compile(f"[{WHITE_SPACE}]{{50000,}}")


def ranks_path(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(2)
def load(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@functools.lru_cache(2)
def _pieces(path: str) -> list[bytes]:
    encoding = load(path)
    known = dict(zip(map(encoding.encode_single_token, encoding.token_byte_values()), encoding.token_byte_values(), strict=True))
    return [known.get(i, b"") for i in range(max(known) + 1)]


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of one text of any length."""
    ids, at = [], 0
    if len(text) >= 50_000:
        for run in LONG_RUN.finditer(text):
            # the pattern leaves the last character of a run to what follows, if anything does
            end = run.end() - (run.end() < len(text))
            ids += encoding.encode_ordinary(text[at : run.start()])
            ids += encoding._encode_single_piece(text[run.start() : end])
            at = end
    return ids + encoding.encode_ordinary(text[at:] if at else text)


def packed_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of a text in four bytes each; as Python numbers, a batch of long texts would take ten times that."""
    return np.array(array("i", encode_text(encoding, text) if text else ()), np.int32)


def _id_lists(lists: list[np.ndarray | None]) -> pa.Array:
    ends = np.cumsum([0, *(0 if x is None else len(x) for x in lists)], dtype=np.int64)
    values = np.concatenate([np.zeros(0, np.int32), *(x for x in lists if x is not None)])
    missing = pa.array([x is None for x in lists])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values), mask=missing)


def encode(docs: DataFrame, path: str, text: str = "text", output: str = "ids", chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Add the token ids of every whole text as an array of integers.

    Special tokens are ordinary text.  A null or empty text has no ids (an empty
    array).  Rows, repeats included, and all other columns stay; a column named
    ``output`` is replaced.
    """

    @F.arrow_udf("array<int>")
    def whole(texts: pa.Array) -> pa.Array:
        encoding = load(path)
        return _id_lists([packed_ids(encoding, x.as_py()) for x in texts])

    @F.arrow_udf("array<int>")
    def part(chunks: pa.Array, numbers: pa.Array, last: pa.Array) -> pa.Array:
        encoding, found = load(path), []
        for chunk, number, is_last in zip(chunks.to_pylist(), numbers.to_pylist(), last.to_pylist(), strict=True):
            first = RESYNC.search(chunk, 1, overlap) if number else None
            end = None if is_last else RESYNC.search(chunk, chunk_chars + 1, chunk_chars + overlap)
            lost = number and not first or not is_last and not end
            found.append(None if lost else packed_ids(encoding, chunk[first.start() if first else 0 : end.start() if end else None]))
        return _id_lists(found)

    def joined(parts):
        return F.when(~F.exists(parts, lambda x: x.isNull()), F.flatten(parts))

    return by_chunks(docs, text, output, whole, part, joined, chunk_chars, overlap)


def decode(docs: DataFrame, path: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for: the tokens' own bytes, one after another.

    Null ids give null, no ids give no bytes.
    """

    @F.arrow_udf("binary")
    def bytes_of(lists: pa.Array) -> pa.Array:
        pieces = _pieces(path)
        values, starts = lists.values.to_numpy(), lists.offsets.to_pylist()
        found = [b"".join(map(pieces.__getitem__, values[a:b].tolist())) for a, b in zip(starts, starts[1:], strict=False)]
        return pa.array(found, pa.binary(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return docs.withColumn(output, bytes_of(F.col(ids)))


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return the length and digests of both."""
    path = tokenizer or ranks_path()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = decode(encode(docs, path).drop("text"), path)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
