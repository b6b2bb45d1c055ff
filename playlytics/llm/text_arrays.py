"""Whole texts as NumPy byte arrays, and position-independent hashes of their parts.

Arrow keeps the texts of a batch in one buffer, so hashing every word or every
byte window of many documents is a handful of array operations. Work goes
through slices of about a megabyte, which bounds memory whatever the batch
holds; a single text longer than that is a slice of its own.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
LONG_SPAN = 128
WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _BASE_INVERSE)}


def slices(texts: pa.Array, limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, bounds) of consecutive rows; row i of a slice is bytes[bounds[i]:bounds[i + 1]].

    A slice has at most ``rows`` rows. A null text counts as an empty one.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, min(first + rows, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def _power(base: int, length: int) -> np.ndarray:
    if len(_powers[base]) < length:
        steps = np.full(max(length, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit of the result depends on every bit given."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def running_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash of 64-bit values, from which ``span_hashes`` reads any span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return sums


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of bytes, from which ``span_hashes`` reads any span."""
    return running_hash(_BYTE_CODES[data])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end); equal bytes hash equally wherever they stand."""
    return (sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(sums))[starts]


def hash_spans(data: np.ndarray, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end) that regular patterns can't make collide; ``sums`` are prefix_sums(data).

    A polynomial modulo 2^64 is the same for some long texts of two alternating
    parts, so spans of ``LONG_SPAN`` bytes or more are digested one by one.
    """
    hashes = mix(span_hashes(sums, starts, ends))
    for i in np.flatnonzero(ends - starts >= LONG_SPAN):
        hashes[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8).digest())
    return hashes


def spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of each run of the bytes that ``inside``, a table of 256, holds true; no run crosses rows."""
    member = np.zeros(len(data) + 1, bool)
    member[:-1] = inside[data]
    starts = member.copy()
    starts[1:] &= ~member[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[heads] = member[heads]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = member[:-1] & (~member[1:] | starts[1:])
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of each word: a run of letters and digits, non-ASCII characters counting as letters."""
    starts, ends, rows = spans(data, bounds, WORD_BYTES)
    return mix(span_hashes(prefix_sums(data), starts, ends)), rows


def chains(hashes: np.ndarray, rows: np.ndarray, offsets: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """(hash, i) of the words at i + each offset, for each i whose words all lie in one row."""
    count = max(0, len(hashes) - offsets[-1])
    total = np.zeros(count, np.uint64)
    for offset in offsets:
        total = total * np.uint64(_BASE) + hashes[offset : offset + count]
    starts = np.flatnonzero(rows[:count] == rows[offsets[-1] : offsets[-1] + count])
    return mix(total[starts]), starts


def repeats(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur twice or more in their row, and which of those are not the first."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(_BASE))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | later, later
