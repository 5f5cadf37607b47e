"""UTF-8 texts of Arrow batches as NumPy arrays: blocks of rows, words, hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


class Block(NamedTuple):
    """Some rows of a batch: their texts end to end, and where each begins and the last ends."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Whole rows in blocks of about ``size`` bytes of text; a longer text is a block of its own. Null texts are empty."""
    for batch in batches:
        text = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        if not len(text):
            continue
        _, ends, chars = text.buffers()
        offsets = np.frombuffer(ends, np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(chars, np.uint8) if chars is not None and chars.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(text):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield Block(batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to


def byte_table(members: Iterable[int]) -> np.ndarray:
    """256 booleans: which bytes are in ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Bytes between words when only white space separates them: blank, and tab to carriage return.
NOT_SPACE = ~byte_table([0x20, *range(0x09, 0x0E)])
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that ``in_word`` marks, and each row's first word number.

    Words never reach across rows. The third array has one entry more than there are rows.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    first[borders] = inside[1:-1][borders]
    last[borders - 1] = inside[1:-1][borders - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(h: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled so that all of its bits depend on all of the input's."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * np.uint64(_BASE)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span stands."""
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive word hashes; runs may reach across rows."""
    n = max(0, len(words) - width + 1)
    h = np.zeros(n, np.uint64)
    for k in range(width):
        h = h * np.uint64(_BASE) + words[k : k + n]
    return mixed(h)


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set within each row's span."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Booleans over ``size`` places: which lie in at least one of the spans."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1]) > 0


def with_columns(rows: pa.RecordBatch, keep: list[str], schema: pa.Schema, **new) -> pa.RecordBatch:
    """The named columns of ``rows`` followed by new ones, in the order and types of ``schema``."""
    columns = {name: rows.column(name) for name in keep} | new
    return pa.RecordBatch.from_arrays(
        [c.cast(f.type) if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type) for f in schema], schema=schema
    )
