"""Whole texts as byte arrays, so that words are found and hashed by numpy rather than in a loop.

A word is a run of bytes other than the six ASCII white-space characters. All functions work on the
UTF-8 bytes of many texts laid end to end; ``offsets`` holds where each text starts, and ends with
the total length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled together: small enough for the work arrays to stay in the processor's cache.
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

PRIME = (1 << 31) - 1
_LOW = np.uint64(PRIME)
_BASES = (1_217_083_943, 777_767_777)
_powers = [(np.ones(1, np.uint64), np.ones(1, np.uint64)) for _ in _BASES]


def laid_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts, none of them null, and where each starts; the last offset is where they end."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string())
    _, bounds, body = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a record batch into runs of rows with about SLICE_BYTES of text: (rows, bytes, offsets).

    A null text counts as an empty one. A text longer than a slice is a slice of its own.
    """
    data, offsets = laid_out(pc.fill_null(batch.column(batch.schema.get_field_index(column)), ""))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of ``inside`` bytes; runs never cross from one text to the next."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finishing steps of SplitMix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _reduced(values: np.ndarray) -> np.ndarray:
    """Values below 2**62 modulo PRIME, or PRIME itself for zero."""
    values = (values & _LOW) + (values >> np.uint64(31))
    return (values & _LOW) + (values >> np.uint64(31))


def powers(n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Powers of each hash base and of its inverse modulo PRIME, at least ``n`` of each."""
    if len(_powers[0][0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate(_BASES):
            made = []
            for factor in (base, pow(base, -1, PRIME)):
                found = np.ones(1, np.uint64)
                while len(found) < size:
                    found = np.concatenate([found, _reduced(found * np.uint64(pow(factor, len(found), PRIME)))])
                made.append(found)
            _powers[i] = tuple(made)
    return _powers


def hashed(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """62-bit hash of each run ``values[start:end]``: equal runs hash alike wherever they stand.

    Runs are read as polynomials modulo a prime, at two places. Modulo a power of two, different runs with the same hash would
    be easy to find.
    """
    if values.dtype == np.uint8:
        halves = [values.astype(np.uint64)] * 2
    else:
        spread = mixed(values.astype(np.uint64))
        halves = [spread >> np.uint64(33), spread & _LOW]
    small = values.dtype == np.uint8 and len(values) < 1 << 25  # products then add up to less than 2**64
    lanes = []
    for half, (up, down) in zip(halves, powers(len(values) + 1)):
        terms = half * up[: len(values)]
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms if small else _reduced(terms), out=total[1:])
        lanes.append(_reduced(_reduced(total[ends] - total[starts]) * down[starts]) % np.uint64(PRIME))
    return mixed(mixed(lanes[0] << np.uint64(31) | lanes[1]) + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): the words of all texts; text i has words first[i] to first[i + 1]."""
    starts, ends = spans(~IS_SPACE[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over the items of each text."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
