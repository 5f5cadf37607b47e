"""Allow and block lists for URLs: a Bloom filter finds possible hits, a hash join the real ones.

An address is a host and a path, and so is a rule. A rule fits an address if it equals a
part of it that begins at a label of the host and ends somewhere in the path. All such
parts are looked up in a blocked Bloom filter of the list, where one part costs one block
of 64 bytes. Only what the filter passes is joined with the list itself, which removes
false positives, so the filter's size changes the work and never the result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailyard.llm.storage import stored
from mailyard.llm.text_arrays import mixed, span_hashes, text_blocks, with_columns

WORDS_IN_BLOCK, BITS_A_RULE, MOST_BLOCKS = 8, 16, 1 << 20
_ADDRESS, _HOST_BYTES, _ROW, _PARTS = "address to look up", "bytes of host", "row of table", "possible rules"


def lower_case(text: Column) -> Column:
    """Only A to Z in lower case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, in lower case, and the path up to ``?`` or ``#``. Both may be empty."""
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, F.substring(url, scheme + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return lower_case(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter's words that stand for each hash, and the one bit that it sets in each of them."""
    block = (hashes % np.uint64(blocks)).astype(np.int64)
    within = np.arange(WORDS_IN_BLOCK)
    bits = mixed(hashes[:, None] + np.uint64(1) + within.astype(np.uint64)) >> np.uint64(58)
    return block[:, None] * WORDS_IN_BLOCK + within, np.uint64(1) << bits


def _filter(rules: DataFrame, blocks: int) -> np.ndarray:
    """The Bloom filter of all rules, of ``blocks`` times 64 bytes."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches, "rule"):
            words, bits = _places(span_hashes(data, offsets[:-1], offsets[1:]), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(words.ravel()), pa.array(bits.ravel().view(np.int64))], names=["word", "bits"])

    found = rules.select("rule").mapInArrow(place, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(blocks * WORDS_IN_BLOCK, np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def _look_up(known, labels: int, lengths: np.ndarray, schema: StructType, keep: list[str]):
    arrow = to_arrow_schema(schema)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        # Small blocks, as an address has many parts.
        for rows, data, offsets in text_blocks(batches, _ADDRESS, size=1 << 16):
            slash = offsets[:-1] + rows.column(_HOST_BYTES).to_numpy()
            dots = np.flatnonzero(data == ord("."))
            dots = dots[dots < slash[np.searchsorted(offsets, dots, "right") - 1]]
            starts = np.sort(np.concatenate([offsets[:-1][slash > offsets[:-1]], dots + 1]))
            row = np.searchsorted(offsets, starts, "right") - 1
            from_end = np.searchsorted(row, row, "right") - np.arange(len(row))
            starts, row = starts[from_end <= labels], row[from_end <= labels]
            ends = slash[row][:, None] + lengths
            which, length = np.nonzero(ends <= offsets[row + 1][:, None])
            a, b = starts[which], ends[which, length]
            words, bits = _places(span_hashes(data, a, b), len(table) // WORDS_IN_BLOCK)
            possible = np.flatnonzero(((table[words] & bits) != 0).all(axis=1))
            flat = data.tobytes()
            parts = pa.array([flat[x:y] for x, y in zip(a[possible].tolist(), b[possible].tolist(), strict=True)], pa.binary())
            cuts = np.searchsorted(row[which[possible]], np.arange(rows.num_rows + 1)).astype(np.int32)
            yield with_columns(rows, keep, arrow, **{_PARTS: pa.ListArray.from_arrays(cuts, parts)})

    return look_up


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The pages' columns, then host, path, rule and verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if the
    URL's path starts with the rule's; the longest rule wins, and of equally long ones that
    with the longest host. Of equal rules with different verdicts the last in alphabetical
    order counts (``block`` rather than ``allow``).
    ``rule`` is host and path of the winner; where no rule fits it is null and the verdict is
    ``default``. Null URLs and those without ``://`` have an empty host and path, which no
    rule fits. A null path in a rule is an empty one. Rules that no URL can have are left out:
    those without host or verdict, with ``/``, ``?`` or ``#`` in the host, or with a path that
    doesn't begin with ``/``.

    Every row gives one row. Pass only the columns of ``pages`` that are needed, as they are
    stored once on the way; those with the new names are replaced.
    """
    spark = pages.sparkSession
    usable = F.col("host").rlike(r"^[^/?#]+$") & F.coalesce("path", F.lit("")).rlike("^(/|$)") & F.col("verdict").isNotNull()
    listed = rules.where(usable).select(
        F.concat(lower_case(F.col("host")), F.coalesce("path", F.lit(""))).alias("rule"),
        (F.length("host") - F.length(F.replace("host", F.lit("."))) + 1).alias("labels"),
        F.coalesce(F.octet_length("path"), F.lit(0)).alias("bytes"),
        "verdict",
    )
    listed = stored(listed.groupBy("rule").agg(F.max("labels").alias("labels"), F.max("bytes").alias("bytes"), F.max("verdict").alias("verdict")), "url-rules")
    size = listed.agg(F.count("*").alias("rules"), F.max("labels").alias("labels")).first()
    # Paths have few distinct lengths: n of them need a list of at least n * n / 2 bytes.
    lengths = np.array(sorted(r.bytes for r in listed.select("bytes").distinct().collect()), np.int64)
    blocks = min(MOST_BLOCKS, 1 + size.rules * BITS_A_RULE // (64 * WORDS_IN_BLOCK))
    known = spark.sparkContext.broadcast(_filter(listed, blocks))

    keep = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.coalesce(url, F.lit("")))
    split = pages.select(*keep, host.alias("host"), path.alias("path")).withColumns(
        {_ROW: F.monotonically_increasing_id(), _ADDRESS: F.concat("host", "path"), _HOST_BYTES: F.octet_length("host").cast("long")}
    )
    schema = StructType([*(f for f in split.schema if f.name not in (_ADDRESS, _HOST_BYTES)), *StructType.fromDDL(f"`{_PARTS}` array<binary>").fields])
    looked_up = stored(split.mapInArrow(_look_up(known, size.labels or 0, lengths, schema, [*keep, "host", "path", _ROW]), schema), "urls-looked-up")

    hits = looked_up.select(F.col(_ROW).alias("hit row"), F.explode(_PARTS).alias("part"))
    hits = hits.join(listed.select(F.col("rule").cast("binary").alias("part"), "rule", "bytes", "verdict"), "part")
    winner = hits.groupBy("hit row").agg(F.max(F.struct(F.octet_length("part").alias("size"), (-F.col("bytes")).alias("host"), "rule", "verdict")).alias("winner"))
    judged = looked_up.join(winner, F.col(_ROW) == F.col("hit row"), "left")
    return judged.select(*keep, "host", "path", F.col("winner.rule").alias("rule"), F.coalesce("winner.verdict", F.lit(default)).alias("verdict"))
