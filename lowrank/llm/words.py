"""Words of whole Arrow text columns as NumPy arrays.

A word is a run of bytes other than space and 0x09-0x0D; A-Z count as a-z. Words are told apart
by a 64-bit hash. Texts are taken in pieces of about a hundred kilobytes, so the working arrays stay small
however long a batch is; one document is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_CODE = mix(LOWER.astype(np.uint64) + np.uint64(1))
CASED_CODE = mix(np.arange(1, 257, dtype=np.uint64))


_BLOCK = 1 << 17


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


class Piece(NamedTuple):
    """Some consecutive texts: their bytes, where each starts (plus the end), and the first row."""

    data: np.ndarray
    offsets: np.ndarray
    first: int


class Words(NamedTuple):
    """Words of a piece: hash, first byte, end byte; `bounds` has each document's first word, plus the end."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def pieces(texts: pa.Array | pa.ChunkedArray, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """The UTF-8 bytes of a text column, several documents at a time; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Piece(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE_CODE) -> np.ndarray:
    """A 64-bit hash of each run data[start:end]; starts and ends ascend.

    The hash is polynomial: differences of one running sum, taken a block at a time.
    """
    low, high = np.zeros(len(starts), np.uint64), np.zeros(len(ends), np.uint64)
    carry = np.uint64(0)
    room, sums = np.empty(min(len(data), _BLOCK), np.uint64), np.empty(min(len(data), _BLOCK) + 1, np.uint64)
    for begin in range(0, len(data), _BLOCK):
        block = data[begin : begin + _BLOCK]
        part = np.take(codes, block, out=room[: len(block)], mode="clip")
        part *= _UP[: len(part)]
        if begin:
            part *= np.uint64(pow(_BASE, begin, 1 << 64))
        sums[0] = carry
        np.cumsum(part, out=sums[1 : len(part) + 1])
        sums[1 : len(part) + 1] += carry
        for edge, out in ((starts, low), (ends, high)):
            first = np.searchsorted(edge, begin, side="right" if begin else "left")
            last = np.searchsorted(edge, begin + len(part), side="right")
            out[first:last] = sums[edge[first:last] - begin]
        carry = sums[len(part)]
    out = (high - low) * _DOWN[starts % _BLOCK]
    if len(data) > _BLOCK:
        far = np.array([pow(_INVERSE, x, 1 << 64) for x in range(0, len(data) + 1, _BLOCK)], np.uint64)
        out *= far[starts // _BLOCK]
    return mix(out + (ends - starts).astype(np.uint64))


def hash_sequences(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Hashes of word sequences that follow each other without gaps; `firsts` has the first word of each."""
    if len(firsts) == 0:
        return np.empty(0, np.uint64)
    place = np.arange(len(hashes)) - np.repeat(firsts, np.diff(np.append(firsts, len(hashes))))
    return mix(np.add.reduceat(hashes * mix(place.astype(np.uint64) + np.uint64(1)), firsts))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that do not cross documents: starts, ends, first run of each document."""
    size = len(inside)
    if size == 0:
        none = np.empty(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    cut = np.zeros(size + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def in_words(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words."""
    return (data != 0x20) & ((data - np.uint8(9)) > 4)


def words_of(piece: Piece) -> Words:
    starts, ends, bounds = runs(in_words(piece.data), piece.offsets)
    return Words(hash_runs(piece.data, starts, ends), starts, ends, bounds)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words, and each document's first one plus the end.

    A document with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    counts = np.diff(bounds)
    number = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(number)))
    total = int(out_bounds[-1])
    owner = np.repeat(np.arange(len(counts)), number)
    first = bounds[:-1][owner] + np.arange(total) - out_bounds[:-1][owner]
    length = np.minimum(counts, width)[owner]
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    out = length.astype(np.uint64)
    for step in range(width):
        word = padded[first + step]
        word[length <= step] = 0
        out = (out ^ word) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return mix(out), out_bounds


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct values in ascending order, and the new bounds."""
    values = values.copy()
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[first:last].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[new], np.concatenate(([0], np.cumsum(new)))[bounds]
