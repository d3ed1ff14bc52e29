"""Words of whole Arrow text columns as NumPy arrays of positions and 64-bit hashes.

The functions work on the UTF-8 bytes of many rows at once, so no Python
object is made per word. A word's hash depends on its bytes alone, never on
where it stands or on the process that computes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Rows are handled in runs of about this many bytes of text.
RUN_BYTES = 2 << 20
#: Bytes hashed at once; small enough for a processor's cache.
HASH_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(base & (2**64 - 1))
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, HASH_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 2**64), HASH_BYTES + 1)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for every byte within one of the closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but a space and the bytes 9 to 13.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: first row, the bytes, and row bounds within them.

    A null is an empty text. A row longer than ``run_bytes`` is a run of its own.
    """
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    bytes_ = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + run_bytes, "right")) - 1)
        yield row, bytes_[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def code_points(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 bytes, and the row bounds within them."""
    before = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), before[rows]


def find_words(data: np.ndarray, rows: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches of ``inside`` bytes; none crosses a row bound."""
    is_in = np.zeros(len(data) + 2, bool)
    is_in[1:-1] = inside[data]
    start = is_in[1:] & ~is_in[:-1]
    end = is_in[:-1] & ~is_in[1:]
    cut = rows[is_in[1:][rows] & is_in[:-1][rows]]
    start[cut] = end[cut] = True
    return np.flatnonzero(start), np.flatnonzero(end)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every word ``data[start:end]``."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = int(np.searchsorted(ends, low + HASH_BYTES, "right"))
        if last == first:  # one word longer than a block
            out[first] = _hash_long(data[low:ends[first]])
            first += 1
            continue
        block = data[low:ends[last - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * _POWER[:len(block)], out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[e] - sums[s]) * _INVERSE[s]
        first = last
    return mix(out)


def _hash_long(word: np.ndarray) -> np.uint64:
    total = 0
    for at in range(0, len(word), HASH_BYTES):
        part = word[at:at + HASH_BYTES].astype(np.uint64) + np.uint64(1)
        value = int((part * _POWER[:len(part)]).sum(dtype=np.uint64))
        total = (total + value * pow(_BASE, at, 2**64)) % 2**64
    return np.uint64(total)


def hash_pieces(data: np.ndarray, rows: np.ndarray, row: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of any pieces ``start:end`` of rows, given in ascending order of their row and counted from its start."""
    out = np.empty(len(row), np.uint64)
    first = 0
    while first < len(rows) - 1:
        last = max(first + 1, int(np.searchsorted(rows, rows[first] + HASH_BYTES, "right")) - 1)
        low, high = np.searchsorted(row, [first, last])
        s, e = (rows[row[low:high]] + x[low:high] - rows[first] for x in (starts, ends))
        block = data[rows[first]:rows[last]]
        if len(block) > HASH_BYTES:  # a single long row
            out[low:high] = [_hash_long(block[a:b]) for a, b in zip(s, e)]
        else:
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum((block.astype(np.uint64) + np.uint64(1)) * _POWER[:len(block)], out=sums[1:])
            out[low:high] = (sums[e] - sums[s]) * _INVERSE[s]
        first = last
    return out
