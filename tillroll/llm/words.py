"""Words and word shingles of Arrow text columns as 64-bit hashes.

Everything here works on whole columns of texts inside a task: the bytes of
all texts are scanned at once, so there is no Python loop over words. A word
is a run of letters and digits in lower case; everything else separates words,
and each letter of a script without blanks is one. A list of values per text is held as one
flat array plus ``bounds``: text ``i`` owns ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words per shingle wherever documents are compared.
SHINGLE_WORDS = 5

# Texts are handled in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(97, 123), *range(65, 91), *range(128, 256)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into consecutive slices of about ``run_bytes`` each.

    Nulls become empty texts. A text longer than that is a slice of its own.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + run_bytes, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (without nulls) end to end, and their bounds."""
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the runs of true bytes, cut at text bounds."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends


def separated(texts: pa.Array) -> pa.Array:
    """Texts in which every mark outside ASCII is a blank, and every letter of a script without blanks is a word."""
    data, _ = text_bytes(texts)
    # The accented letters of western languages begin with the byte 0xC3 and need no look.
    # The two signs among them count as letters.
    if not ((data == 0xC2) | (data >= 0xC4)).any():
        return texts
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN×÷]+", " ")
    return pc.replace_substring_regex(texts, r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*)", r" \1 ")


def stem_hashes(texts: pa.Array, lengths: tuple[int | None, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the first bytes of every word, for each of some ``lengths``, and the bounds of each text's words.

    None stands for the whole word; so does a length that a word doesn't have.
    """
    data, bounds = text_bytes(pc.utf8_lower(separated(texts)))
    starts, ends = spans(_WORD_BYTE[data], bounds)
    hashes = [np.empty(len(starts), np.uint64) for _ in lengths]
    first = 0
    while first < len(starts):
        # Polynomial prefix sums give every word of the piece at once.
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + RUN_BYTES)))
        base = starts[first]
        piece = data[base : ends[last - 1]].astype(np.uint64) + np.uint64(1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _powers(_BASE, len(piece)), out=total[1:])
        at, end = starts[first:last] - base, ends[first:last] - base
        shift = _powers(_INVERSE, len(piece))[at]
        for out, length in zip(hashes, lengths):
            to = end if length is None else np.minimum(end, at + length)
            out[first:last] = (total[to] - total[at]) * shift
        first = last
    return [mix(out) for out in hashes], np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the bounds of each text's words."""
    (hashes,), bounds = stem_hashes(texts, (None,))
    return hashes, bounds


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64; the usual length is kept."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, RUN_BYTES), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if count <= 2 * RUN_BYTES:
            _POWERS[base] = known
    return known[:count]


def shingles(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` consecutive words, and each text's bounds.

    A text with fewer words has one shingle of all its words, one without
    words has none.
    """
    length = np.diff(bounds)
    count = np.where(length >= size, length - size + 1, np.minimum(length, 1))
    out = np.concatenate([[0], np.cumsum(count)])
    first = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], count)
    end = np.repeat(bounds[1:], count)
    hashes = np.zeros(len(first), np.uint64)
    for at in range(size):
        place = first + at
        word = np.where(place < end, words[np.minimum(place, len(words) - 1)], np.uint64(0))
        hashes = hashes * np.uint64(_BASE) + word
    return mix(hashes), out


def counted(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of each text in ascending order, how often each occurs, and their bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1], bounds[1:]):
        values[start:end].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[bounds[:-1][bounds[:-1] < len(values)]] = True
    place = np.flatnonzero(fresh)
    return values[place], np.diff(place, append=len(values)), np.searchsorted(place, bounds)


def counted_shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, their counts and bounds."""
    return counted(*shingles(*word_hashes(texts), size))
