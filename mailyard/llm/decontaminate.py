"""Benchmark passages in training documents, found by suffix arrays.

Texts become lower-case words with one blank after each. Every block of documents is a
shard with its own array of word suffixes, sorted by their first bytes. Each window of
benchmark words is looked up in it by binary search; the suffixes between the two ends
found are all its verbatim occurrences. Documents never leave the task that reads them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailyard.llm.text_arrays import LOWER, byte_table, covered, text_blocks, with_columns, word_spans

#: Digits, letters and all of non-ASCII make words.
WORD = byte_table([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
KEY_BYTES = 64
BENCHMARK_BYTES = 8 << 20


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts as lower-case words, each followed by a blank; where each word starts; each row's first word."""
    starts, ends, first = word_spans(data, offsets, WORD)
    lengths = ends - starts
    text = np.full(int(lengths.sum()) + len(starts), ord(" "), np.uint8)
    at = np.cumsum(lengths + 1) - lengths - 1
    inside = np.ones(len(text), bool)
    inside[at + lengths] = False
    text[inside] = LOWER[data[covered(starts, ends, len(data))]]
    return text, at, first


class Passages(NamedTuple):
    """Distinct windows of benchmark words, with the items that hold each."""

    windows: list[bytes]
    words: np.ndarray
    items: list[list[str]]


def passages(item_ids: list, texts: list[str | None], width: int) -> Passages:
    """All windows of ``width`` words; an item with fewer words is one window, one without any has none."""
    found: dict[bytes, tuple[int, set[str]]] = {}
    for item, text in zip(item_ids, texts, strict=True):
        raw = np.frombuffer((text or "").encode(), np.uint8)
        plain, at, _ = plain_words(raw, np.array([0, len(raw)]))
        flat, ends = plain.tobytes(), [*at.tolist(), len(plain)]
        size = min(width, len(at))
        for k in range(len(at) - size + 1 if size else 0):
            found.setdefault(flat[ends[k] : ends[k + size]], (size, set()))[1].add(str(item))
    windows = sorted(found)
    return Passages(windows, np.array([found[w][0] for w in windows], np.int64), [sorted(found[w][1]) for w in windows])


def occurrences(text: np.ndarray, at: np.ndarray, sought: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Every (word number, window number) at which a window stands in a shard's text.

    Windows never match across documents if the caller drops matches that do.
    """
    padded = np.concatenate([text, np.zeros(KEY_BYTES, np.uint8)])
    prefixes = np.lib.stride_tricks.sliding_window_view(padded, KEY_BYTES)[at]
    prefixes = np.ascontiguousarray(prefixes).view(f"S{KEY_BYTES}").ravel()
    suffixes = np.argsort(prefixes)
    prefixes = prefixes[suffixes]
    low = np.array([w[:KEY_BYTES] for w in sought.windows], f"S{KEY_BYTES}")
    # The least string above all that begin with the window: every window ends in a blank or is cut.
    high = np.array([w[:KEY_BYTES] + b"\xff" * (KEY_BYTES - len(w)) for w in sought.windows], f"S{KEY_BYTES}")
    a, b = np.searchsorted(prefixes, low), np.searchsorted(prefixes, high, "right")
    window = np.repeat(np.arange(len(a)), b - a)
    word = suffixes[np.arange(len(window)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + np.repeat(a, b - a)]
    flat, lengths = text.tobytes(), [len(w) for w in sought.windows]
    for k in np.flatnonzero(np.array(lengths)[window] > KEY_BYTES).tolist():
        p, w = int(at[word[k]]), int(window[k])
        if flat[p + KEY_BYTES : p + lengths[w]] != sought.windows[w][KEY_BYTES:]:
            window[k] = -1
    return word[window >= 0], window[window >= 0]


def _search(sought, schema: StructType, keep: list[str]):
    arrow = to_arrow_schema(schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: Passages = sought.value
        for rows, data, offsets in text_blocks(batches):
            text, at, first = plain_words(data, offsets)
            row_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
            word, window = occurrences(text, at, windows) if len(at) and windows.windows else (np.zeros(0, int), np.zeros(0, int))
            last = word + windows.words[window] - 1 if len(word) else word
            whole = last < len(at)
            whole[whole] = row_of[last[whole]] == row_of[word[whole]]
            word, window, last = word[whole], window[whole], last[whole]
            hit = covered(word, last + 1, len(at))
            found: list[set[str]] = [set(x) for x in rows.column("item_ids").to_pylist()]
            pairs = np.unique(np.stack([row_of[word], window]), axis=1) if len(word) else np.zeros((2, 0), int)
            for r, w in pairs.T.tolist():
                found[r].update(windows.items[w])
            before = rows.column("hits").to_pylist()
            hits = []
            for r, (i, j) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
                mine = hit[i:j]
                for run in before[r]:
                    mine[run["word"] : run["word"] + run["words"]] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[0], mine.view(np.int8), [0]]))).tolist() if mine.any() else []
                hits.append([{"word": x, "words": y - x} for x, y in zip(edges[::2], edges[1::2], strict=True)])
            yield with_columns(rows, keep, arrow, n_words=np.diff(first), hits=hits, item_ids=[sorted(x) for x in found])

    return search


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents' columns, then n_words, hits and item_ids.

    ``hits`` are the maximal runs of words that benchmark windows cover (first word,
    number of words), and ``item_ids`` the items they come from, as sorted strings. The
    benchmark is sent to the executors in parts of at most about ``BENCHMARK_BYTES``,
    each searched in a pass of its own. Null and wordless texts match nothing; rows that
    repeat are each searched. Columns of the documents with the new names are replaced.
    """
    spark = documents.sparkSession
    texts = benchmark.select("item_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BENCHMARK_BYTES
    none = "n_words bigint, hits array<struct<word: bigint, words: bigint>>, item_ids array<string>"
    found = documents.drop("n_words", "hits", "item_ids")
    keep = found.columns
    found = found.selectExpr("*", *(f"cast({v} as {t}) as {k}" for k, v, t in (("n_words", "0", "bigint"), ("hits", "array()", "array<struct<word: bigint, words: bigint>>"), ("item_ids", "array()", "array<string>"))))
    schema = StructType([*found.schema.fields[: len(keep)], *StructType.fromDDL(none).fields])
    for part in range(parts):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        sought = spark.sparkContext.broadcast(passages([r.item_id for r in rows], [r.text for r in rows], width))
        found = found.mapInArrow(_search(sought, schema, keep), schema)
    return found
