"""Near-duplicate documents by one-permutation MinHash.

A document's set holds the hashes of its distinct word shingles. One hash function
splits the set over ``bins`` bins, each bin keeps its smallest value, and empty bins
borrow from a filled one that a fixed random order of the bins names (optimal
densification). Bands of neighbouring bins give bucket keys. Documents that share a
bucket are candidates, and pairs are confirmed on the full sets. A few turns compare
each bucket with one centre, which then leaves it; that connects most groups with m - 1
pairs for a bucket of m documents. Buckets that still hold unconnected documents are
then compared all with all, in cells of bounded size, so no candidate pair is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailyard.llm.components import smallest_reachable
from mailyard.llm.storage import stored
from mailyard.llm.text_arrays import LOWER, NOT_SPACE, span_hashes, text_blocks, window_hashes, with_columns, word_spans

BANDS, BAND_BINS = 32, 5
CENTRE_TURNS = 3
#: About how many documents and shingles one part of a large bucket has; a cell compares two parts.
PART_DOCS, PART_SHINGLES = 512, 1 << 19


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes in ascending order."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    words = span_hashes(data, starts, ends)
    windows = window_hashes(words, width)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            yield np.unique(windows[a : b - width + 1])
        else:
            yield window_hashes(words[a:b], b - a) if b > a else words[:0]


@lru_cache(maxsize=1)
def _borrowing_order(bins: int) -> np.ndarray:
    """For each bin, a fixed random order in which it asks the others for a value."""
    rng = np.random.default_rng(bins)
    return np.stack([rng.permutation(bins) for _ in range(bins)])


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The one-permutation MinHash of an ascending, non-empty set of 64-bit hashes."""
    bin_of = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    filled, first = np.unique(bin_of, return_index=True)
    out = np.zeros(bins, np.uint64)
    out[filled] = shingles[first]
    if len(filled) < bins:
        has = np.zeros(bins, bool)
        has[filled] = True
        empty = np.flatnonzero(~has)
        order = _borrowing_order(bins)[empty]
        out[empty] = out[order[np.arange(len(empty)), has[order].argmax(axis=1)]]
    return out


def _sketches(width: int, schema: StructType):
    arrow = to_arrow_schema(schema)
    bins = BANDS * BAND_BINS
    salt = np.arange(BANDS, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            sizes, digests, buckets = [], [], []
            for s in shingle_sets(data, offsets, width):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                if len(s):
                    bands = signature(s, bins).reshape(BANDS, BAND_BINS)
                    h = salt.copy()
                    for k in range(BAND_BINS):
                        h = (h ^ bands[:, k]) * np.uint64(0x9E3779B97F4A7C15)
                        h ^= h >> np.uint64(32)
                    buckets.append(h.view(np.int64))
                else:
                    buckets.append(None)
            yield with_columns(rows, ["doc_id"], arrow, n_shingles=sizes, set_digest=digests, buckets=buckets)

    return sketch


def _confirm(width: int, threshold: int, schema: StructType):
    arrow = to_arrow_schema(schema)

    def sets(batch: pa.RecordBatch, column: str) -> Iterator[np.ndarray]:
        for _, data, offsets in text_blocks([batch], column):
            yield from shingle_sets(data, offsets, width)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for a, b in zip(sets(batch, "text_a"), sets(batch, "text_b"), strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True))
                close.append(both > 0 and 100 * both >= threshold * (len(a) + len(b) - both))
            yield with_columns(batch.filter(pa.array(close, pa.bool_())), ["a", "b"], arrow)

    return confirm


def near_duplicate_groups(documents: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``width`` is the number of words in a shingle and ``threshold`` the least similarity
    in percent. ``component_id`` is the smallest doc_id that links lead to. Documents
    without words have no shingles and stand alone. Rows that repeat a doc_id are each placed
    by their own text. A row without doc_id joins the group of an equal set, if there is
    one, and is always kept.
    """
    texts = documents.select("doc_id", "text")
    schema = StructType.fromDDL("doc_id bigint, n_shingles bigint, set_digest binary, buckets array<bigint>")
    sketches = stored(texts.mapInArrow(_sketches(width, schema), schema), "sketches")

    # Of equal sets only the smallest doc_id goes on.
    sets = stored(sketches.where("set_digest is not null").groupBy("set_digest").agg(F.min("doc_id").alias("set_id")), "sets")
    sketches = sketches.join(sets, "set_digest", "left")
    placed = sketches.where("doc_id = set_id").select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    placed = stored(placed.join(shared, "bucket").groupBy("bucket", "doc_id").agg(F.max("n_shingles").alias("n_shingles")), "buckets")
    texts = stored(texts.join(placed.select("doc_id").distinct(), "doc_id", "left_semi"), "candidates")
    labels = None
    for turn in range(CENTRE_TURNS):
        found, placed = _star_links(placed, labels, texts, width, threshold, turn)
        if found.isEmpty():
            break
        labels = _merged(labels, found)
    found = _remaining_links(placed, labels, texts, width, threshold)
    if not found.isEmpty():
        labels = _merged(labels, found)
    component = F.coalesce("set_id", "doc_id")
    if labels is not None:
        sketches = sketches.join(labels.withColumnRenamed("doc_id", "id"), F.col("set_id") == F.col("id"), "left")
        component = F.coalesce("label", component)
    return sketches.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _merged(labels: DataFrame | None, found: DataFrame) -> DataFrame:
    """The labels after the links ``found`` have joined their groups."""
    if labels is not None:
        found = found.unionByName(labels.select(F.col("doc_id").alias("a"), F.col("label").alias("b")))
    return smallest_reachable(found)


def _labelled(placed: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return placed.withColumn("label", F.col("doc_id"))
    return placed.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))


def _star_links(placed: DataFrame, labels: DataFrame | None, texts: DataFrame, width: int, threshold: int, turn: int) -> tuple[DataFrame, DataFrame]:
    """Confirmed links of each bucket's centre with members of other labels, and what is still to be compared.

    The first turn's centre is the bucket's smallest doc_id, which most buckets of a group
    share; later turns draw another centre for each bucket. Centres leave their bucket,
    and buckets with a single label are done.
    """
    rank = F.struct(F.xxhash64("doc_id", "bucket", F.lit(turn)) if turn else F.lit(0), "doc_id", "label")
    marked = _labelled(placed, labels)
    centres = marked.groupBy("bucket").agg(F.min(rank).alias("c"), F.min("label").alias("low"), F.max("label").alias("high"))
    centres = stored(centres.where("low < high").select("bucket", F.col("c.doc_id").alias("b"), F.col("c.label").alias("centre_label")), "centres")
    pairs = stored(marked.join(centres, "bucket").where("label <> centre_label").select(F.col("doc_id").alias("a"), "b").distinct(), "pairs")
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    schema = StructType.fromDDL("a bigint, b bigint")
    links = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_confirm(width, threshold, schema), schema)
    return stored(links, "links"), stored(placed.join(centres, "bucket").where("doc_id <> b").select(placed.columns), "uncompared")


def _cell_links(width: int, threshold: int):
    """Links that connect the groups of a cell: members of its lower part against those of its upper part."""

    def link(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("part", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        sets = [s for _, data, offsets in text_blocks(cell.to_batches()) for s in shingle_sets(data, offsets, width)]
        sizes = np.array([len(s) for s in sets])
        ids, label, part = (cell[c].to_numpy()[sizes > 0].copy() for c in ("doc_id", "label", "part"))
        sizes = sizes[sizes > 0]
        kinds, codes = np.unique(np.concatenate(sets), return_inverse=True)
        begins = np.concatenate([[0], np.cumsum(sizes)])
        upper = int(np.searchsorted(part, part[-1]))
        others, at = codes[begins[upper] :], begins[upper:-1] - begins[upper]
        has, a, b = np.zeros(len(kinds), np.int32), [], []
        for k in range(upper or len(ids)):
            if (label[upper:] == label[k]).all():
                continue
            own = codes[begins[k] : begins[k + 1]]
            has[own] = 1
            both = np.add.reduceat(has[others], at)
            has[own] = 0
            close = (both > 0) & (100 * both >= threshold * (sizes[k] + sizes[upper:] - both)) & (label[upper:] != label[k])
            joined, one = np.unique(label[upper:][close], return_index=True)
            if len(joined):
                a += [ids[k]] * len(joined)
                b += ids[upper:][close][one].tolist()
                label[np.isin(label, joined)] = label[k]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def _remaining_links(placed: DataFrame, labels: DataFrame | None, texts: DataFrame, width: int, threshold: int) -> DataFrame:
    """Confirmed links between all members of a bucket that have different labels.

    A large bucket is split into parts and each two parts meet in a cell, so a text is
    sent once for each part, not for each pair. Buckets with the same members are compared once.
    """
    marked = stored(_labelled(placed, labels), "unconnected")
    member = F.xxhash64("doc_id")
    buckets = marked.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.bit_xor(member).alias("members"), F.min("label").alias("low"), F.max("label").alias("high")
    )
    buckets = buckets.where("low < high").groupBy("members", "n", "size").agg(F.min("bucket").alias("bucket"))
    parts = F.least("n", F.greatest(F.ceil(F.col("n") / PART_DOCS), F.ceil(F.col("size") / PART_SHINGLES)))
    buckets = stored(buckets.select("bucket", parts.alias("parts")), "open-buckets")
    split = marked.join(buckets, "bucket").withColumn("part", F.pmod(member, "parts"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    cells = split.select("bucket", F.least("part", "other").alias("lower"), F.greatest("part", "other").alias("upper"), "part", "doc_id", "label")
    links = cells.join(texts, "doc_id").groupBy("bucket", "lower", "upper").applyInArrow(_cell_links(width, threshold), "a bigint, b bigint")
    return stored(links, "links")
