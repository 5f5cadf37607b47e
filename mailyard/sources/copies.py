"""Landed copies: picking the copy a job reads, and keeping one copy per load date.

A landed file holds one full copy of its source per ``landed_at``. Jobs read the
newest copy; the landing job keeps one copy per calendar day, the latest of that day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailyard.functions.columns import wall_clock
from mailyard.operators.history import SnapshotRejected
from mailyard.session import STORED_CODEC, read_if_present


#: Days that a landing task writes at once; it sorts the rows of any others.
MAX_OPEN_DAYS = 16


def copy_times(df: DataFrame, as_of: dt.datetime | None = None) -> list[dt.datetime]:
    """Distinct ``landed_at`` values, oldest first (one per copy, so a short list)."""
    times = df.select("landed_at").distinct()
    if as_of is not None:
        times = times.filter(F.col("landed_at") <= wall_clock(as_of))
    return [r[0] for r in times.orderBy("landed_at").collect()]


def landing_dates(*tables: DataFrame) -> list[dt.date]:
    """The days on which anything landed in any of the tables, oldest first (one for each day, so a short list)."""
    days = [df.select(F.to_date("landed_at").alias("day")).distinct() for df in tables]
    return sorted(r.day for r in reduce(DataFrame.union, days).distinct().collect())


def latest_landed_at(df: DataFrame, as_of: dt.datetime | None = None) -> dt.datetime | None:
    """The newest ``landed_at`` (not after ``as_of`` when given), or None."""
    if as_of is not None:
        df = df.filter(F.col("landed_at") <= wall_clock(as_of))
    return df.agg(F.max("landed_at")).first()[0]


def copy_at(df: DataFrame, landed_at: dt.datetime | None) -> DataFrame:
    """Rows of the copy landed at exactly ``landed_at``; no rows for None.

    The bound is a literal, so it reaches the Parquet scan as a pushed filter.
    """
    if landed_at is None:
        return df.limit(0)
    return df.filter(F.col("landed_at") == wall_clock(landed_at))


def latest_copy(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The most recent landed copy (as of ``as_of`` when given)."""
    return copy_at(df, latest_landed_at(df, as_of))


def latest_copy_keys(listing_files: DataFrame, status_files: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Raw key text of every row in the newest listing and status copies, untouched."""
    listings = latest_copy(listing_files, as_of).select(
        F.lit("listings").alias("file"), "landed_at", F.col("slug").alias("raw_key")
    )
    status = latest_copy(status_files, as_of).select(
        F.lit("status").alias("file"), "landed_at", F.col("email").alias("raw_key")
    )
    return listings.unionByName(status)


def last_copy_per_day(df: DataFrame) -> DataFrame:
    """Rows of the last copy of each load date, with ``load_date`` added.

    Earlier copies of the same day are dropped whole. The per-day maximum is one
    row per date, so the join back is a broadcast of a calendar-sized table.
    """
    with_date = df.withColumn("load_date", F.to_date("landed_at"))
    last = with_date.groupBy("load_date").agg(F.max("landed_at").alias("landed_at"))
    return with_date.join(F.broadcast(last), ["load_date", "landed_at"], "left_semi")


def land_raw(df: DataFrame, root: str) -> None:
    """Write the last copy of each day under ``root``, partitioned by ``load_date``.

    Dynamic partition overwrite replaces only the dates present in ``df``, so a
    same-day rerun replaces that day and leaves every other day as it was. Each task writes
    what it reads, to one open file for each day, so a copy of any size is neither
    shuffled nor sorted.
    """
    conf, open_files = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(open_files)
    conf.set(open_files, str(MAX_OPEN_DAYS))
    try:
        (
            last_copy_per_day(df)
            .write.mode("overwrite")
            .option("compression", STORED_CODEC)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_date")
            .parquet(root)
        )
    finally:
        conf.set(open_files, before)


def land_new_copies(df: DataFrame, root: str) -> DataFrame:
    """Land the copies of ``df`` that are newer than all under ``root``, and read back what is landed there.

    ``<root>_seen`` lists the time of every copy that came in, those replaced by a later
    one of their day included. A copy that is not listed there and is older than the
    newest landed one came too late and is rejected before anything is written.
    """
    spark, seen_at = df.sparkSession, f"{root}_seen"
    landed, seen = read_if_present(spark, root), read_if_present(spark, seen_at)
    newest = None if landed is None else latest_landed_at(landed)
    times = copy_times(df)
    if seen is not None:
        known = set(copy_times(seen))
    elif newest is not None:
        # Landed before times were listed: what a landed copy replaced is older and of the same day.
        last = {t.date(): t for t in copy_times(landed)}
        known = {t for t in times if t.date() in last and t <= last[t.date()]}
    else:
        known = set()
    new = [t for t in times if t not in known]
    if new and newest is not None and new[0] < newest:
        raise SnapshotRejected(f"the copy of {new[0]} came in after that of {newest} was landed under {root}")
    if new or seen is None:
        listed = new if seen is not None else sorted(known.union(new))
        spark.createDataFrame([(t,) for t in listed], "landed_at timestamp_ntz").coalesce(1).write.mode("append").parquet(seen_at)
    land_raw(df if newest is None else df.filter(F.col("landed_at") > wall_clock(newest)), root)
    return read_landed(spark, root, df.schema).drop("load_date")


def read_landed(spark, root: str, schema, load_date: dt.date | None = None) -> DataFrame:
    """Read landed copies; with ``load_date`` only that day's partition is scanned."""
    with_date = T.StructType(list(schema.fields) + [T.StructField("load_date", T.DateType())])
    df = spark.read.schema(with_date).parquet(root)
    if load_date is not None:
        df = df.filter(F.col("load_date") == F.lit(load_date))
    return df


def landed_copy_rows(listing_files: DataFrame, status_files: DataFrame) -> DataFrame:
    """Rows kept by landing both files: the last copy per file and day, raw values."""
    listings = last_copy_per_day(listing_files).select(
        F.lit("listings").alias("file"),
        "load_date",
        "landed_at",
        "slug",
        "contact_email",
        "tier",
        F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("string").alias("status"),
    )
    status = last_copy_per_day(status_files).select(
        F.lit("status").alias("file"),
        "load_date",
        "landed_at",
        "slug",
        F.lit(None).cast("string").alias("contact_email"),
        F.lit(None).cast("string").alias("tier"),
        "email",
        "status",
    )
    return listings.unionByName(status)
