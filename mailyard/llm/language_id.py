"""Language identification by n-gram filters that answer for all languages at once.

Each slot of the filter is a word with one bit per language. An n-gram sets its
languages' bits in a few slots; what these slots have in common are the languages that
hold the n-gram, and sometimes one more. A text's n-grams are looked up together, each
language's bits are counted, and the share expected from false positives is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailyard.llm.storage import stored
from mailyard.llm.text_arrays import LOWER, mixed, text_blocks, with_columns

GRAM_BYTES, HASHES, SLOT_BITS = 5, 2, 20


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's n-grams of lower-case bytes, between blanks, and where each row's begin."""
    n = len(offsets) - 1
    padded = np.full(len(data) + (GRAM_BYTES - 1) * n, ord(" "), np.uint64)
    place = np.arange(len(data)) + np.repeat(np.arange(n) * (GRAM_BYTES - 1) + GRAM_BYTES // 2, np.diff(offsets))
    padded[place] = LOWER[data]
    codes = np.zeros(max(0, len(padded) - GRAM_BYTES + 1), np.uint64)
    for k in range(GRAM_BYTES):
        codes = (codes << np.uint64(8)) | padded[k : k + len(codes)]
    return codes, offsets + np.arange(n + 1) * (GRAM_BYTES - 1)


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    h = mixed(codes)
    return [(h >> np.uint64(64 - SLOT_BITS * (k + 1))) & np.uint64((1 << SLOT_BITS) - 1) for k in range(HASHES)]


class LanguageFilter:
    """Languages in order, the slots, and each language's rate of false positives."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        if len(self.languages) > 64:
            raise ValueError("a slot has bits for 64 languages")
        self.slots = np.zeros(1 << SLOT_BITS, np.uint64)
        for bit, language in enumerate(self.languages):
            for slots in _slots(grams[language]):
                self.slots[slots] |= np.uint64(1 << bit)
        filled = [np.count_nonzero(self.slots & np.uint64(1 << bit)) / len(self.slots) for bit in range(len(self.languages))]
        self.false_rates = np.array(filled) ** HASHES

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each row and language, the share of the row's n-grams that the language holds."""
        codes, begins = _grams(data, offsets)
        held = np.full(len(codes), ~np.uint64(0))
        for slots in _slots(codes):
            held &= self.slots[slots]
        begins = np.minimum(begins, len(codes))
        total = np.maximum(np.diff(begins), 1)
        out = np.empty((len(offsets) - 1, len(self.languages)))
        for bit, rate in enumerate(self.false_rates):
            sums = np.concatenate([[0], np.cumsum((held >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
            out[:, bit] = np.clip(((sums[begins[1:]] - sums[begins[:-1]]) / total - rate) / (1 - rate), 0, 1)
        return out


def _gram_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, how many of a block's texts have each n-gram."""
    for rows, data, offsets in text_blocks(batches):
        codes, begins = _grams(data, offsets)
        languages = rows.column("lang").to_pylist()
        for language in sorted(set(languages)):
            own = [np.unique(codes[begins[r] : begins[r + 1]]) for r, x in enumerate(languages) if x == language]
            grams, n = np.unique(np.concatenate(own), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams)), pa.array(grams.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])


def train_language_filter(labelled: DataFrame, texts_per_language: int = 2000, least_share: float = 0.02, grams_per_language: int = 50_000) -> LanguageFilter:
    """A filter from rows of (lang, text); rows without either teach nothing.

    It is fitted on at most ``texts_per_language`` texts of each language, those with the
    smallest hashes. A language holds the n-grams that at least ``least_share`` of its texts
    have, and of these at most the ``grams_per_language`` commonest.
    """
    rows = labelled.select("lang", "text").where("lang is not null and text is not null").withColumn("draw", F.xxhash64("text"))
    # Thresholds on the hash keep about the wanted number, without ordering a language's texts.
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().limit(65).collect()}
    if not sizes:
        return LanguageFilter({})
    whole = 1 << 40
    some = F.lit(False)
    for language, n in sizes.items():
        some = some | ((F.col("lang") == language) & (F.pmod("draw", F.lit(whole)) < int(whole * min(1, texts_per_language / n))))
    sample = stored(rows.where(some).drop("draw"), "language-sample")
    n = {r.lang: r["count"] for r in sample.groupBy("lang").count().collect()}
    counted = sample.mapInArrow(_gram_texts, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    enough = F.lit(False)
    for language, texts in n.items():
        enough = enough | ((F.col("lang") == language) & (F.col("n") >= max(1, least_share * texts)))
    common = stored(counted.where(enough), "common-grams")
    grams = {}
    for language in n:
        own = common.where(F.col("lang") == language).orderBy(F.desc("n"), "gram").limit(grams_per_language)
        grams[language] = own.select("gram").toArrow()["gram"].to_numpy().view(np.uint64)
    return LanguageFilter(grams)


def predict_languages(documents: DataFrame, languages: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred and score of every row, from its whole text alone.

    The score is the share of the text's n-grams that the chosen language holds; of equal
    ones the first language by name wins. Texts that are null or have no letter are
    ``und`` with score 0, as are all if no language was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(languages)
    schema = StructType.fromDDL("doc_id bigint, lang_pred string, score double")
    arrow = to_arrow_schema(schema)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for rows, data, offsets in text_blocks(batches):
            wordy = rows.column("has_letter").to_numpy(zero_copy_only=False) & bool(known.languages)
            shares = known.shares(data, offsets) if known.languages else np.zeros((len(wordy), 1))
            best = shares.argmax(axis=1)
            names = [known.languages[b] if w else "und" for b, w in zip(best, wordy, strict=True)]
            yield with_columns(rows, ["doc_id"], arrow, lang_pred=names, score=np.where(wordy, shares[np.arange(len(best)), best], 0.0))

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select("doc_id", "text", has_letter.alias("has_letter")).mapInArrow(predict, schema)
