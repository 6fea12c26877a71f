"""Word and shingle hashes of whole Arrow batches, in vectorised NumPy.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return; A-Z count as a-z.  A word's hash is a polynomial
over random 64-bit byte codes, taken from one running sum per piece of text, so
no Python object is made for any word.  With ``CASE_CODES``, A-Z differ from a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
PIECE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_random = np.random.default_rng(20_240_607)
CASE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_CODES = CASE_CODES.copy()
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_STEPS = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a batch and where each starts (one more at the end); null texts are empty."""
    texts = pa.array(texts.fill_null(""), pa.large_string()) if texts.type != pa.large_string() else texts.fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def slices(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Neighbouring texts of a batch, about ``most`` bytes at a time, so that what is worked out from them stays small."""
    if len(texts):
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(ends // most)) + 1).tolist(), len(texts)]
        yield from (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False))


def _pieces(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about PIECE_BYTES that end where a text or a word ends."""
    at, n = 0, len(data)
    while at < n:
        end = min(at + PIECE_BYTES, n)
        if end < n:
            whole = int(starts[np.searchsorted(starts, end, "right") - 1])
            if whole > at:
                end = whole
            else:
                while end < n and not SPACES[data[end - 1 : end + PIECE_BYTES]].any():
                    end += PIECE_BYTES
                end = n if end >= n else end + int(np.argmax(SPACES[data[end - 1 : end + PIECE_BYTES]]))
        end = min(end, n)
        yield at, end
        at = end


def word_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray = _CODES) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the index of each text's first word (one more at the end)."""
    hashes, froms = [], []
    for at, end in _pieces(data, starts):
        part = data[at:end]
        word = ~SPACES[part]
        cuts = starts[np.searchsorted(starts, at) : np.searchsorted(starts, end)] - at
        first = word.copy()
        first[1:] &= ~word[:-1]
        first[cuts[word[cuts]]] = True
        last = word.copy()
        last[:-1] &= ~word[1:]
        cuts = cuts[cuts > 0] - 1
        last[cuts[word[cuts]]] = True
        a, b = np.flatnonzero(first), np.flatnonzero(last) + 1
        powers, inverses = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * powers[: len(part)], out=sums[1:])
        hashes.append(mix((sums[b] - sums[a]) * inverses[a]))
        froms.append(a + at)
    hashes, froms = (np.concatenate(x) if x else np.zeros(0, kind) for x, kind in ((hashes, np.uint64), (froms, np.int64)))
    splits = np.searchsorted(froms, starts)
    return hashes, splits


def window_hashes(hashes: np.ndarray, splits: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and the index of each text's first run.

    A text with fewer words has one run, all its words; a text without words has none.
    """
    n = len(hashes)
    words = np.diff(splits)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out[: n - k] += hashes[k:] * _STEPS[k] if k else hashes * _STEPS[0]
    short = np.flatnonzero((words > 0) & (words < size))
    for i in short:
        out[splits[i]] = np.sum(hashes[splits[i] : splits[i + 1]] * _STEPS[: words[i]]) + np.uint64(words[i])
    runs = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
    keep = np.ones(n, bool)
    dropped = words - runs  # the last words of a text start no run of their own
    ends = np.repeat(splits[1:], dropped)
    keep[ends - 1 - (np.arange(len(ends)) - np.repeat(np.cumsum(dropped) - dropped, dropped))] = False
    return mix(out[keep]), np.concatenate([[0], np.cumsum(runs)])


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all 5-word shingles of a batch of texts, repeats included, and the index of each text's first."""
    return window_hashes(*word_hashes(*text_bytes(texts)))
