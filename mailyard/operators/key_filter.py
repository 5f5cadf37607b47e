"""Leaving out rows that a join by key would drop anyway, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_BITS = 32_768  # what ``bitmap_construct_agg`` holds in one row
BITS_PER_KEY = 8
MAX_PAGES = 8_192  # 32 MB in all, which every executor can hold
MARKS = 4  # bits that each key sets in its page
WORD_BYTES = 4


def likely_matches(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """All ``rows`` whose ``keys`` are in ``wanted``, and about one in forty of the others.

    Bitmaps of the hashed keys are broadcast, so no row moves. Their size has a limit; with
    more keys than it allows for, more of the other rows stay. A join with ``wanted`` must
    follow. ``wanted`` is read twice and should be stored.
    """
    pages = min(MAX_PAGES, -(-wanted.count() * BITS_PER_KEY // PAGE_BITS) or 1)
    page = F.pmod(F.xxhash64(*keys), F.lit(pages))
    # Each mark is another 15 bits of a second hash.
    marks = F.xxhash64(F.lit(1), *keys)
    bits = [F.shiftright(marks, 15 * i).bitwiseAND(F.lit(PAGE_BITS - 1)) for i in range(MARKS)]
    marked = wanted.select(page.alias("_page"), F.explode(F.array(*bits)).alias("_bit"))
    bitmaps = marked.groupBy("_page").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    starts = F.sequence(F.lit(1), F.lit(PAGE_BITS // 8), F.lit(WORD_BYTES))
    word = lambda start: F.conv(F.hex(F.substring("_bits", start, F.lit(WORD_BYTES))), 16, -10).cast("long")
    words = bitmaps.select("_page", F.transform(starts, word).alias("_words"))
    return rows.join(F.broadcast(words), page == F.col("_page")).filter(_all_set(bits)).select(*rows.columns)


def _all_set(bits: list):
    """Whether the page has every one of ``bits``; the first byte of a word is its highest."""
    found = F.lit(True)
    for bit in bits:
        byte = F.shiftright(bit, 3)
        place = (WORD_BYTES - 1 - byte % WORD_BYTES) * 8 + bit % 8
        found &= F.call_function("bit_get", F.get("_words", F.shiftright(bit, 5).cast("int")), place.cast("int")) == 1
    return found
