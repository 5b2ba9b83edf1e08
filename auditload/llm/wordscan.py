"""Word positions and hashes of whole Arrow batches of text, computed on the byte buffers with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  These are single bytes in UTF-8, so bytes can be
scanned without decoding.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are scanned in groups of about this many bytes, so temporary arrays stay small whatever the batch.
GROUP_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a group of texts: byte ranges in ``data``, and the first word of each text (one more at the end)."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        begin = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(begin, lengths)
        letters = self.data[np.repeat(self.starts, lengths) + place].astype(np.uint64) + np.uint64(1)
        powers = np.cumprod(np.full(int(lengths.max()), BASE, np.uint64))
        return mix(np.add.reduceat(letters * powers[place], begin) + lengths.astype(np.uint64))

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """The different words, and for each word which of them it is."""
        lengths = self.ends - self.starts
        solid = np.zeros(len(self.data) + 1, np.int8)
        solid[self.starts] += 1
        solid[self.ends] -= 1
        letters = self.data[np.cumsum(solid[:-1], dtype=np.int8).view(bool)]
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]: self.ends[i]].tobytes()

    def words(self, text: int) -> list[bytes]:
        """The words of one text of the group."""
        a, b = self.texts[text], self.texts[text + 1]
        return self.data[self.starts[a]: self.ends[b - 1]].tobytes().split() if b > a else []


def scan(column: pa.Array, lower: bool = False, group_bytes: int = GROUP_BYTES) -> Iterator[Words]:
    """Scan a string column group by group; ``lower`` turns A-Z into a-z first."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and at[-1] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + group_bytes, "right")) - 1)
        last = min(last, len(column))
        yield _scan_group(data[at[first]: at[last]], at[first: last + 1] - at[first], first, lower)
        first = last


def _scan_group(data: np.ndarray, at: np.ndarray, first: int, lower: bool) -> Words:
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    solid = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return Words(first, data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, at))
