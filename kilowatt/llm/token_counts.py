"""Token counts of a scored BPE vocabulary with byte fallback, by a finite-state transducer.

No piece of such a vocabulary continues after a space that follows other text,
so texts fall into units (spaces, then other characters) that are tokenised
independently.  Within a unit, the tokens of a prefix are fixed by its last
token: the one that ends there and stands beside the last token of what comes
before it as the tokeniser itself would leave the two.  A state holds, for each
place where a longer piece may have begun, the last token before it and how many
tokens it lies behind; reading a character leads to the next state and emits by
how much the token count changes.  States and transitions are compiled when a
text first needs them, then reused.

A chunk of a text acts on the state it is entered in only up to its first unit
border.  Its map is therefore the text before that border, a fixed count, and
the text after its last border; maps of neighbouring chunks compose
associatively, in any order of pairs.
"""

from __future__ import annotations

import functools
import os
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.llm.long_texts import CHUNK_CHARS, by_chunks
from kilowatt.llm.tables import read_table

SPACE = "▁"
UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BORDER = re.compile(f"(?<=[^{SPACE}]){SPACE}")
TOKEN_LIMIT = 4096
#: Units remembered by a worker; beyond it, it starts afresh. Longer units are never remembered.
REMEMBERED, REMEMBERED_CHARS = 400_000, 48


class State(dict):
    """Next state and change of the token count by character."""

    __slots__ = ("suffix", "starts", "machine")

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = step = self.machine.step(self, char)
        return step


class Transducer:
    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        model = self.library
        reserved = (model.is_control, model.is_byte, model.is_unknown)
        self.pieces = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if not any(kind(i) for kind in reserved)}
        if any(BORDER.search(x) or "\n" in x for x in self.pieces):
            raise ValueError(f"{path} has pieces that span words or lines; its units are not independent")
        self.prefixes = {x[:n] for x in self.pieces for n in range(1, len(x) + 1)}
        self.states: dict[tuple, State] = {}
        self.stands: dict[tuple[str, str], bool] = {}
        self.start = self.state("", ((0, "", 0),))

    def state(self, suffix: str, starts: tuple) -> State:
        found = self.states.get((suffix, starts))
        if found is None:
            found = self.states[suffix, starts] = State()
            found.suffix, found.starts, found.machine = suffix, starts, self
        return found

    def tokens(self, text: str) -> list[int]:
        """The library's tokens of a text, free of the space it adds in front."""
        return self.library.encode("\n" + text)[2:]

    def beside(self, left: str, right: str) -> bool:
        """Whether the tokeniser leaves these two pieces side by side (the first may be missing)."""
        known = self.stands.get((left, right))
        if known is None:
            ids = [self.pieces[left]] if left else []
            known = self.stands[left, right] = self.tokens(left + right) == [*ids, self.pieces[right]]
        return known

    def step(self, state: State, char: str) -> tuple[State, int]:
        """``starts`` of a state: how far back a piece may have begun, the last token there, its count less the present one."""
        last, change = "", None
        kept = []
        for back, before, behind in state.starts:
            piece = state.suffix[len(state.suffix) - back :] + char
            if piece in self.prefixes:
                kept.append((back + 1, before, behind))
                if change is None and piece in self.pieces and self.beside(before, piece):
                    last, change = piece, behind + 1
        if change is None:  # a character without a piece of its own: one token for each byte
            change, kept = len(self.tokens(char)), []
        starts = (*((back, before, behind - change) for back, before, behind in kept), (0, last, 0))
        return self.state((state.suffix + char)[len(state.suffix) + 1 - starts[0][0] :], starts), change

    def count(self, unit: str) -> int:
        state, total = self.start, 0
        for char in unit:
            state, change = state[char]
            total += change
        return total


class UnitCounts(dict):
    """Token count by unit: the transducer's path through it, remembered."""

    def __init__(self, path: str):
        self.machine = Transducer(path)

    def __missing__(self, unit: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
            if len(self.machine.states) > REMEMBERED:
                self.machine.states = {}
                self.machine.start = self.machine.state("", ((0, "", 0),))
        total = self.machine.count(unit)
        if len(unit) <= REMEMBERED_CHARS:
            self[unit] = total
        return total

    def total(self, text: str) -> int:
        return sum(map(self.__getitem__, UNITS.findall(text)))


@functools.lru_cache(2)
def load(path: str) -> UnitCounts:
    return UnitCounts(path)


def state_map(counts: UnitCounts, text: str) -> tuple[str, int, str | None]:
    """What a chunk does to the state: text before its first border, tokens up to its last, text after it (null without a border)."""
    first = BORDER.search(text)
    if not first:
        return text, 0, None
    last = first.start()
    at = text.rfind(SPACE)
    while at > last:
        if text[at - 1] != SPACE:
            last = at
            break
        at = text.rfind(SPACE, 0, at)
    return text[: first.start()], counts.total(text[first.start() : last]), text[last:]


def compose(counts: UnitCounts, left: tuple, right: tuple) -> tuple[str, int, str | None]:
    """The map of two neighbouring chunks."""
    (head, n, tail), (next_head, m, next_tail) = left, right
    if tail is None:
        head, n, tail = state_map(counts, head + next_head)
    elif next_tail is None:
        joint, more, rest = state_map(counts, tail + next_head)
        return (head, n, joint) if rest is None else (head, n + counts.total(joint) + more, rest)
    else:
        return head, n + counts.total(tail + next_head) + m, next_tail
    if next_tail is None:
        return head, n, tail
    return head, n + (counts.total(tail) if tail is not None else 0) + m, next_tail


def count_tokens(docs: DataFrame, path: str, text: str = "text", output: str = "n_tokens", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Add the number of tokens of every whole text, without begin, end or other added tokens.

    A null or empty text has none.  Strings that look like special tokens are
    ordinary text.  Rows, repeats included, and all other columns stay; a column
    named ``output`` is replaced.
    """

    @F.arrow_udf("long")
    def whole(texts: pa.Array) -> pa.Array:
        counts = load(path)
        return pa.array([counts.total(SPACE + x.replace(" ", SPACE)) if x else 0 for x in texts.to_pylist()], pa.int64())

    @F.arrow_udf("struct<head:string,count:long,tail:string>")
    def part(chunks: pa.Array, numbers: pa.Array, last: pa.Array) -> pa.Array:
        counts = load(path)
        maps = (state_map(counts, SPACE * (not number) + x.replace(" ", SPACE)) for x, number in zip(chunks.to_pylist(), numbers.to_pylist(), strict=True))
        return pa.array([dict(zip(("head", "count", "tail"), x, strict=True)) for x in maps], pa.struct({"head": pa.string(), "count": pa.int64(), "tail": pa.string()}))

    @F.arrow_udf("long")
    def joined(parts: pa.Array) -> pa.Array:
        counts, totals = load(path), []
        for maps in parts.to_pylist():
            maps = [tuple(x.values()) for x in maps]
            while len(maps) > 1:  # pairs of neighbours, so that each round halves their number
                maps = [compose(counts, *maps[k : k + 2]) if k + 1 < len(maps) else maps[k] for k in range(0, len(maps), 2)]
            head, n, tail = maps[0]
            totals.append(counts.total(head) + n + counts.total(tail or ""))
        return pa.array(totals, pa.int64())

    return by_chunks(docs, text, output, whole, part, joined, chunk_chars)


def document_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
