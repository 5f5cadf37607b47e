"""Quality rules for documents: simple counts, and perplexity bands per language.

Spark counts every run of six bytes, which spans the end of one word and the start of the
next, with the number of documents that have it. A modified Kneser-Ney model of the runs
found in two or more documents gives each run its log probability. Only such shared runs
count as known, or a page of noise would explain itself. The results are stored in the
shared folder as sorted arrays that grow with the corpus. Tasks read them array by array and never hold them
whole. Each document's mean surprise is compared with those of its language: far above is
gibberish, far below is text that repeats a narrow pattern.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailyard.llm.storage import shared_table, stored
from mailyard.llm.text_arrays import NOT_SPACE, byte_table, covered, per_row, span_hashes, text_blocks, window_hashes, with_columns, word_spans
from mailyard.session import fresh_folder

ORDER, LOWEST = 6, 4
#: Bytes of text whose n-grams are looked up together; a longer text is looked up by itself.
LOOKUP_BYTES = 4 << 20
_GROUP_GRAMS = 1_000_000
SYMBOLS = byte_table(b"#*$%&|<>")
_START_OF_CHAR = ~byte_table(range(0x80, 0xC0))


def _low(codes: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` bytes of each code."""
    return codes & np.int64((1 << 8 * order) - 1)


def gram_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram that lies within one row, its bytes read as one number, and each row's first n-gram."""
    n = max(0, len(data) - ORDER + 1)
    codes = np.zeros(n, np.int64)
    for k in range(ORDER):
        codes <<= 8
        codes |= data[k : k + n]
    counts = np.maximum(np.diff(offsets) - ORDER + 1, 0)
    crossing = np.zeros(len(data) + 1, np.int32)
    np.add.at(crossing, offsets[:-1] + counts, 1)
    np.add.at(crossing, offsets[1:], -1)
    return codes[np.cumsum(crossing)[:n] == 0], np.concatenate([[0], np.cumsum(counts)])


class KneserNey:
    """An interpolated modified Kneser-Ney model of n-gram codes.

    ``levels`` holds, from the highest order down to ``LOWEST``: sorted codes, the log
    probability of each, sorted context codes and the log weight each gives to the
    next lower order. Below the last order all bytes are equally likely.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        tables = [(codes, counts.astype(np.float64))]
        for order in range(ORDER - 1, LOWEST - 1, -1):
            kinds, preceding = np.unique(_low(tables[-1][0], order), return_counts=True)
            tables.append((kinds, preceding.astype(np.float64)))
        self.levels = []
        for order, (keys, c) in zip(range(LOWEST, ORDER + 1), reversed(tables), strict=True):
            contexts, inverse = np.unique(keys >> 8, return_inverse=True)
            discount = self._discounts(c)[np.minimum(c, 3).astype(int)]
            total = np.bincount(inverse, c, len(contexts))
            weight = np.bincount(inverse, discount, len(contexts)) / total
            below = np.full(len(keys), 1 / 256)
            if self.levels:
                below = np.exp(self.levels[0][1][np.searchsorted(self.levels[0][0], _low(keys, order - 1))])
            p = (c - discount) / total[inverse] + weight[inverse] * below
            self.levels.insert(0, (keys, np.log(p), contexts, np.log(np.maximum(weight, 1e-12))))

    @staticmethod
    def _discounts(c: np.ndarray) -> np.ndarray:
        """What to take off counts of 1, 2 and 3 or more, from how many n-grams have each count."""
        n1, n2, n3, n4 = (float(np.count_nonzero(c == k)) for k in (1, 2, 3, 4))
        if not (n1 and n2 and n3 and n4):
            return np.array([0, 0.5, 0.75, 0.9])
        y = n1 / (n1 + 2 * n2)
        return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.95, 1.95, 2.95])

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """Of each n-gram's last byte after the ones before it."""
        out = np.zeros(len(codes))
        left, now = np.arange(len(codes)), codes
        for order, (keys, logs, contexts, weights) in zip(range(ORDER, LOWEST - 1, -1), self.levels, strict=True):
            at, seen = _found(keys, now)
            out[left[seen]] += logs[at[seen]]
            left, now = left[~seen], now[~seen]
            at, seen = _found(contexts, now >> 8)
            out[left[seen]] += weights[at[seen]]
            now = _low(now, order - 1)
        out[left] -= np.log(256)
        return out


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number would stand among the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in text_blocks(batches, size=LOOKUP_BYTES):
        codes, begins = gram_codes(data, offsets)
        # Six bytes of n-gram and two of row number fill one number, so one sort gives both counts.
        rows = np.repeat(np.arange(len(begins) - 1, dtype=np.uint64) & np.uint64(0xFFFF), np.diff(begins))
        both = np.sort((codes.astype(np.uint64) << np.uint64(16)) | rows)
        codes = (both >> np.uint64(16)).astype(np.int64)
        first = np.flatnonzero(np.diff(codes, prepend=-1))
        another = np.concatenate([[1], both[1:] != both[:-1]])[: len(both)]
        n_docs = np.add.reduceat(another, first) if len(first) else first
        yield pa.RecordBatch.from_arrays([pa.array(codes[first]), pa.array(np.diff(first, append=len(codes))), pa.array(n_docs, pa.int64())], names=["gram", "n", "n_docs"])


def _gram_scores(group: pa.Table) -> pa.Table:
    group = group.sort_by("gram")
    codes, shared = group["gram"].to_numpy(), group["n_docs"].to_numpy() > 1
    scores = KneserNey(codes[shared], group["n"].to_numpy()[shared]).log_probability(codes)
    return pa.table({"gram": codes, "score": scores.astype(np.float32)})


def store_perplexity_model(documents: DataFrame) -> str:
    """The folder that holds the log probability of every n-gram of the texts, in sorted files.

    All that an n-gram's probability depends on shares its third to fifth byte, so the
    model is worked out in groups of these. One such key has at most 256**3 n-grams.
    """
    spark = documents.sparkSession
    counts = documents.select("text").mapInArrow(_count_grams, "gram bigint, n bigint, n_docs bigint")
    counts = stored(counts.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")), "gram-counts")
    groups = 8 + counts.count() // _GROUP_GRAMS
    middle = F.shiftright("gram", 8).bitwiseAND(0xFFFFFF)
    scores = counts.groupBy(F.pmod(F.xxhash64(middle), F.lit(groups)).alias("part")).applyInArrow(_gram_scores, "gram bigint, score float")
    path = fresh_folder(spark, "perplexity-model")
    scores.write.parquet(path)
    return path


def _look_up(model: str, codes: np.ndarray) -> np.ndarray:
    """The stored log probability of each n-gram, read from one sorted array after another."""
    kinds, places = np.unique(codes, return_inverse=True)
    scores = np.zeros(len(kinds), np.float32)
    if len(kinds):
        for part in shared_table(model).to_batches(batch_size=_GROUP_GRAMS):
            grams = part.column("gram").to_numpy()
            at, here = _found(kinds, grams)
            scores[at[here]] = part.column("score").to_numpy()[here]
    return scores[places]


def _repeat_flags(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words lie in a window of three that stands twice or more in their text."""
    row = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    windows = window_hashes(span_hashes(data, starts, ends), 3)
    inside = row[2:] == row[: len(windows)]
    at = np.flatnonzero(inside)
    own = windows[at] + row[at] * np.uint64(0xD6E8FEB86659FD93)
    in_order = np.sort(own)
    twice = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    if not len(twice):
        return np.zeros(len(starts), bool)
    at = at[twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own]
    return covered(at, at + 3, len(starts))


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many lines with a word equal an earlier line of the same text."""
    cuts = np.flatnonzero(data == ord("\n"))
    begins = np.sort(np.concatenate([offsets[:-1], cuts + 1]))
    stops = np.sort(np.concatenate([cuts, offsets[1:]]))
    wordy = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    begins, stops = begins[wordy], stops[wordy]
    row = np.searchsorted(offsets, begins, "right") - 1
    own = span_hashes(data, begins, stops) + row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    _, kept = np.unique(own, return_index=True)
    return np.bincount(row, minlength=len(offsets) - 1) - np.bincount(row[kept], minlength=len(offsets) - 1)


def _measure(model: str, schema: StructType):
    arrow = to_arrow_schema(schema)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, size=LOOKUP_BYTES):
            starts, ends, first = word_spans(data, offsets, NOT_SPACE)
            codes, begins = gram_codes(data, offsets)
            sums = np.concatenate([[0.0], np.cumsum(_look_up(model, codes), dtype=np.float64)])
            n = np.diff(begins)
            surprise = np.where(n > 0, -(sums[begins[1:]] - sums[begins[:-1]]) / np.maximum(n, 1), np.nan)
            yield with_columns(
                rows, [f.name for f in schema if f.name in ("doc_id", "lang", "row_id")], arrow,
                n_words=np.diff(first),
                word_chars=per_row(NOT_SPACE[data] & _START_OF_CHAR[data], offsets),
                n_symbols=per_row(SYMBOLS[data], offsets),
                n_dup_lines=_repeated_lines(data, offsets, starts),
                n_repeat_words=per_row(_repeat_flags(data, starts, ends, first), first),
                surprise=pa.array(surprise, from_pandas=True),
            )

    return measure


def quality_verdicts(documents: DataFrame, spread: float = 4.0, least_band: float = 0.8, min_words: int = 50) -> DataFrame:
    """One row per document: doc_id, lang, word and line counts, surprise, base_failed, kept.

    A document fails the base rules with fewer than ``min_words`` words, or when more than
    half of its words lie in three-word windows that it repeats. Of the others, those are
    rejected whose mean surprise (log perplexity per byte) lies more than ``spread``
    interquartile ranges outside the quartiles of their language. The quartiles of running
    prose can lie very close together, so the margin is at least ``least_band``, which leaves
    room for clean texts with tables, keys or addresses. It is wider for short texts, whose mean
    varies more. Null languages form one group. Null and empty texts have no words and fail.
    """
    model = store_perplexity_model(documents)
    schema = StructType.fromDDL(
        "doc_id bigint, lang string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, surprise double"
    )
    measured = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text").mapInArrow(_measure(model, schema), schema)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(measured.withColumn("base_failed", failed), "measures")
    # Rounding bounds the number of distinct values, so the quartiles are exact at any size.
    steps = measured.where("not base_failed").groupBy("lang", F.round("surprise", 3).alias("at")).count()
    quartiles = steps.groupBy("lang").agg(F.percentile("at", F.array(F.lit(0.25), F.lit(0.75)), F.col("count")).alias("q"))
    margin = F.greatest(spread * (F.col("q")[1] - F.col("q")[0]), F.lit(least_band))
    bands = stored(quartiles.select(F.col("lang").alias("language"), F.col("q")[0].alias("low"), F.col("q")[1].alias("high"), margin.alias("margin")), "bands")
    room = F.col("margin") * F.sqrt(1 + 1000 / F.greatest("word_chars", F.lit(1)))
    return (
        measured.join(bands, F.col("lang") == F.col("language"), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("surprise").between(F.col("low") - room, F.col("high") + room), F.lit(True)))
        .drop("language", "low", "high", "margin")
    )
