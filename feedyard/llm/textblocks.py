"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space and the control characters tab to
carriage return.  Texts arrive in Arrow columns; their bytes are hashed in
blocks of bounded size, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
# A random 64-bit value for each byte, and the same with A-Z read as a-z.
CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256).astype(np.uint64) * 2 + 1
FOLDED = CODES.copy()
FOLDED[65:91] = CODES[97:123]
BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    hashes: np.ndarray  # 64-bit hash of each word
    starts: np.ndarray  # its first byte in the block
    ends: np.ndarray  # the byte behind it
    first: np.ndarray  # index of each text's first word, and the number of words


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) \
        -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row behind the last, bytes, offsets) of consecutive texts
    that hold ``max_bytes`` together; a longer text makes a block of its own."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, content = column.buffers()
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32) if bounds else np.zeros(1)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    content = np.frombuffer(content, np.uint8) if content else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, content[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(content: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """The words of a block of texts; ``fold_case`` makes A-Z equal a-z."""
    inside = ~WHITE[content]
    near = np.zeros(len(content) + 2, dtype=bool)
    near[1:-1] = inside
    before = near[:-1].copy()
    before[offsets] = False
    after = near[1:].copy()
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, ends, first)
    lengths = ends - starts
    begins = np.cumsum(lengths) - lengths
    place = np.arange(begins[-1] + lengths[-1]) - np.repeat(begins, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), BASE))
    codes = (FOLDED if fold_case else CODES)[content[inside]]
    return Words(mix(np.add.reduceat(codes * powers[place], begins)), starts, ends, first)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of each text, and where each
    text's runs begin.  A text with fewer words makes one run of them all."""
    counts = np.diff(words.first)
    index = np.arange(len(words.hashes))
    last = np.repeat(words.first[1:], counts)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(index), np.uint64)
    factor = BASE
    for j in range(size):
        total += np.where(index + j < last, padded[j:j + len(index)] * factor, np.uint64(0))
        factor = np.uint64(int(factor) * int(BASE) % (1 << 64))
    full = (index + size <= last) | (index == np.repeat(words.first[:-1], counts))
    per_text = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(total[full]), np.concatenate([[0], np.cumsum(per_text)])
