"""Splitting and hashing words of whole Arrow batches, on their UTF-8 bytes.

Every separator that the operators of this package use is an ASCII character, so
words can be found on the bytes of a whole batch at once, without a Python object
for each of them. A word is known by a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text makes a piece of its own.
#: Work on a piece takes some 40 times its size of memory, in each Python process of an executor.
PIECE_BYTES = 1 << 18

#: A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words made of letters and digits; all bytes of non-ASCII characters count.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

#: Bytes of words that only white space separates.
NONSPACE = np.ones(256, dtype=bool)
NONSPACE[9:14] = NONSPACE[32] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys over all bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {"n": 0}


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64; a text over a piece's size gets its own."""
    def powers(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out)

    size = max(n + 1, PIECE_BYTES + 1)
    if size > PIECE_BYTES + 1:
        return powers(_BASE, size), powers(pow(_BASE, -1, 1 << 64), size)
    if not _powers["n"]:
        _powers.update(n=size, up=powers(_BASE, size), down=powers(pow(_BASE, -1, 1 << 64), size))
    return _powers["up"], _powers["down"]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes, and where each text starts and ends in them; null counts as empty."""
    texts = pc.fill_null(texts, "")
    _, ends, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(ends, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows of at most ``PIECE_BYTES``: first row, bytes, offsets."""
    data, offsets = utf8(texts)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class Words:
    """Words of some texts: byte ranges, hashes, and each text's range of words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, letters: np.ndarray):
        data = LOWER[data]
        inside = letters[data]
        filled = offsets[:-1][np.diff(offsets) > 0]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[filled] = inside[filled]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        ends = np.append(filled[1:], len(data))[:len(filled)] - 1
        last[ends] = inside[ends]
        self.data, self.starts, self.ends = data, np.flatnonzero(first), np.flatnonzero(last) + 1
        #: words ``bounds[i]`` to ``bounds[i + 1]`` are those of text i
        self.bounds = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        up, down = _base_powers(len(self.data))
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_KEYS[self.data] * up[:len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts] + (self.ends - self.starts).astype(np.uint64))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value of each word over each text."""
        return np.diff(np.append(0, np.cumsum(values))[self.bounds])

    def prints(self, hashes: np.ndarray) -> np.ndarray:
        """A 64-bit number for each text that stands for its words in their order."""
        place = np.arange(len(hashes)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        return self.per_text(mix(hashes + place.astype(np.uint64))).view(np.int64)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by its first word; runs may cross texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(_BASE) + hashes[i:i + n])
    return out


def lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from its flat values and each list's length."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values, kind))
