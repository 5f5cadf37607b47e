"""Incremental loading of the replies fact: a lookback window and a keyed merge.

Each daily run reprocesses the inbound messages dated within ``lookback_days`` of
the newest message already loaded, attributes them again and replaces loaded rows
with the same key. Rows are stored partitioned by the month they were received;
the key hashes the received date, so a row never moves between partitions and a
merge only rewrites the months its batch touches.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.operators.facts import fact_replies
from mailyard.session import STORED_CODEC, fresh_folder, read_if_present, stored_once

EPOCH = dt.date(1970, 1, 1)
PARTITION_COLUMN = "received_month"
MERGE_NOTE = "merged string, partition_col string"


def window_start(target: DataFrame, date_col: str, lookback_days: int) -> DataFrame:
    """One row: the newest loaded date (1970-01-01 when empty) minus the lookback."""
    newest = F.coalesce(F.max(date_col), F.lit(EPOCH))
    return target.agg(F.date_sub(newest, lookback_days).alias("_window_start"))


def lookback_window(source: DataFrame, target: DataFrame, date_col: str, lookback_days: int = 14) -> DataFrame:
    """Source rows dated on or after the target's newest date minus the lookback (inclusive).

    The bound is a one-row aggregate joined by broadcast, so the source is filtered
    where it is read and never shuffled for it.
    """
    bound = window_start(target, date_col, lookback_days)
    return (
        source.crossJoin(F.broadcast(bound))
        .filter(F.col(date_col) >= F.col("_window_start"))
        .drop("_window_start")
    )


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not in the batch, then every batch row.

    Target rows absent from the batch stay as they are; applying the same batch
    twice gives the same rows.
    """
    keys = batch.select(key).distinct()
    return target.join(keys, key, "left_anti").unionByName(batch)


def with_partition(df: DataFrame, date_col: str = "received_on") -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.trunc(F.col(date_col), "month"))


def write_partitioned(df: DataFrame, path: str, dynamic: bool) -> None:
    """Write replies partitioned by received month (dynamic: replace only those months)."""
    _write_partitions(df, path, PARTITION_COLUMN, dynamic)


def upsert_by_keys(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Like ``upsert_by_key`` for a composite key, where null key parts match each other."""
    found = batch.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    return target.join(found, cond, "left_anti").unionByName(batch)


def merge_by_keys(spark: SparkSession, path: str, batch: DataFrame, keys: list[str], partition_col: str) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` partitioned by ``partition_col``.

    Only the partitions the batch touches are read and rewritten. The merged
    partitions are first written to a fresh folder, because a Parquet table cannot
    be overwritten while it is being read; dynamic partition overwrite then
    replaces exactly those partitions. A key must never change partition. The
    first merge into a missing table creates it. A merge that stops while it replaces
    partitions is completed by the next one (see ``finish_merge``).
    """
    finish_merge(spark, path)
    batch = stored_once(batch, "merge-batch")
    current = read_if_present(spark, path)
    if current is None:
        _write_partitions(batch, path, partition_col, dynamic=False)
        return spark.read.parquet(path)
    touched = batch.select(partition_col).distinct()
    affected = current.join(F.broadcast(touched), partition_col, "left_semi")
    merged = upsert_by_keys(affected, batch.select(*current.columns), keys)
    staging_path = fresh_folder(spark, "merge")
    merged.write.mode("overwrite").parquet(staging_path)
    _note_merge(spark, path, staging_path, partition_col)
    finish_merge(spark, path)
    return spark.read.parquet(path)


def _note_merge(spark: SparkSession, path: str, merged: str | None, partition_col: str | None) -> None:
    row = spark.createDataFrame([(merged, partition_col)], MERGE_NOTE)
    row.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}_merge")


def finish_merge(spark: SparkSession, path: str) -> None:
    """Replace the partitions that a merge into the table at ``path`` has ready, if there are any.

    A note beside the table names the merged partitions from the moment they are complete
    until the table has them. Replacing them twice gives the same table, so a run that
    finds such a note after a stop repeats the step. Call this before reading a table that
    merges write to. If a stop damages the note itself, the table is whole: the note is
    only written before the first partition is replaced or after the last.
    """
    note = read_if_present(spark, f"{path.rstrip('/')}_merge", MERGE_NOTE)
    ready = note.where("merged is not null").first() if note is not None else None
    if ready:
        _write_partitions(spark.read.parquet(ready.merged), path, ready.partition_col, dynamic=True)
        _note_merge(spark, path, None, None)


def _write_partitions(df: DataFrame, path: str, partition_col: str, dynamic: bool) -> None:
    mode = "dynamic" if dynamic else "static"
    (
        df.hint("rebalance", F.col(partition_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .option("compression", STORED_CODEC)
        .partitionBy(partition_col)
        .parquet(path)
    )


def merge_into_table(spark: SparkSession, path: str, batch: DataFrame, key: str) -> DataFrame:
    """Merge a batch of replies into the replies table at ``path`` by ``key``.

    The table is partitioned by received month; the key hashes the received date,
    so only the months the batch touches are rewritten.
    """
    return merge_by_keys(spark, path, with_partition(batch), [key], PARTITION_COLUMN)


def load_replies(
    spark: SparkSession,
    path: str,
    staged_replies: DataFrame,
    fact_sends_df: DataFrame,
    lookback_days: int = 14,
    full_refresh: bool = False,
) -> DataFrame:
    """One daily run of the replies fact stored at ``path``.

    A first run, or a full refresh, builds the fact from every staged reply. Later
    runs reprocess the lookback window and merge it by ``reply_id``. Rerunning a
    finished run changes nothing, since the window's rows are replaced by the same
    rows.
    """
    finish_merge(spark, path)
    current = None if full_refresh else read_if_present(spark, path)
    if current is None:
        write_partitioned(with_partition(fact_replies(staged_replies, fact_sends_df)), path, dynamic=False)
        return spark.read.parquet(path)
    window = lookback_window(staged_replies, current, "received_on", lookback_days)
    return merge_into_table(spark, path, fact_replies(window, fact_sends_df), "reply_id")


def catch_up_replies(
    spark: SparkSession, folder: str, staged_replies: DataFrame, fact_sends_df: DataFrame, lookback_days: int, landed: DataFrame
) -> DataFrame:
    """Bring the replies fact under ``folder`` up to the newest landing date, as one run per date would.

    ``fact_replies`` is the table and ``runs`` the dates up to which it was loaded, written
    after it. With neither, all runs so far are worked out in one pass. Later dates are
    loaded one by one, each with its own window; without a new date nothing changes.
    ``staged_replies`` and the raw lines in ``landed`` carry ``landed_at``.
    """
    table, runs = os.path.join(folder, "fact_replies"), os.path.join(folder, "runs")
    finish_merge(spark, table)
    done = read_if_present(spark, runs)
    last = None if done is None else done.agg(F.max("run_date")).first()[0]
    dates = landed.select(F.to_date("landed_at").alias("run_date")).distinct()
    new = [r[0] for r in (dates if last is None else dates.filter(F.col("run_date") > F.lit(last))).orderBy("run_date").collect()]
    if last is None:
        loaded = replayed_incremental_load(staged_replies, fact_sends_df, lookback_days, landed)
        write_partitioned(with_partition(loaded), table, dynamic=False)
    else:
        for day in new:
            visible = staged_replies.filter(F.to_date("landed_at") <= F.lit(day)).drop("landed_at")
            load_replies(spark, table, visible, fact_sends_df, lookback_days)
    if new:
        spark.createDataFrame([(new[-1],)], "run_date date").coalesce(1).write.mode("append").parquet(runs)
    return spark.read.schema(with_partition(fact_replies(staged_replies.drop("landed_at"), fact_sends_df)).schema).parquet(table)


def incremental_windows(
    staged_replies: DataFrame, lookback_days: int = 14, landed: DataFrame | None = None
) -> DataFrame:
    """For every reply key, whether the daily runs over the inbox log would load it.

    ``staged_replies`` carries ``landed_at``. There is one run per landing date; a
    run sees lines landed by the end of its date. Its window starts at the newest
    loaded date minus the lookback, and because every run loads the newest visible
    message, the newest loaded date before a run is simply the newest date among
    lines landed on earlier dates. A key is first seen at the run of its earliest
    landing; the window only moves forward, so that run decides: the key is loaded
    if that is the first run (a full build) or its date is inside that run's
    window. Returns reply_id, received_on, first_landed_at, window_start, loaded.
    ``landed`` (raw lines with ``landed_at``) sets the run dates when given, so a
    day that landed only comments still counts as a run.

    The per-date table has one row per landing date, a calendar-bounded size, so
    its running maximum is cheap even though it is ordered globally.
    """
    keyed = staged_replies.filter(F.col("reply_id").isNotNull())
    run_dates = (landed if landed is not None else staged_replies).select(
        F.to_date("landed_at").alias("run_date")
    ).distinct()
    daily = keyed.groupBy(F.to_date("landed_at").alias("run_date")).agg(F.max("received_on").alias("_day_max"))
    runs = run_dates.join(daily, "run_date", "left")
    earlier = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "run_date",
        F.date_sub(F.coalesce(F.max("_day_max").over(earlier), F.lit(EPOCH)), lookback_days).alias("window_start"),
        (F.row_number().over(Window.orderBy("run_date")) == 1).alias("_first_run"),
    )
    per_key = keyed.groupBy("reply_id").agg(
        F.min("received_on").alias("received_on"), F.min("landed_at").alias("first_landed_at")
    )
    seen = per_key.join(F.broadcast(runs), F.to_date("first_landed_at") == F.col("run_date"), "inner")
    loaded = F.col("_first_run") | (F.col("received_on") >= F.col("window_start"))
    return seen.select(
        "reply_id",
        "received_on",
        "first_landed_at",
        F.when(~F.col("_first_run"), F.col("window_start")).alias("window_start"),
        loaded.alias("loaded"),
    )


def replayed_incremental_load(
    staged_replies: DataFrame, fact_sends_df: DataFrame, lookback_days: int = 14, landed: DataFrame | None = None
) -> DataFrame:
    """The replies table left by the daily runs over the whole inbox log, as it landed.

    Attribution uses the full sends fact, so every loaded row equals its
    full-refresh row; the runs only decide which keys are loaded.
    """
    full = fact_replies(staged_replies.drop("landed_at"), fact_sends_df)
    loaded = incremental_windows(staged_replies, lookback_days, landed).filter("loaded").select("reply_id")
    return full.join(loaded, "reply_id", "left_semi")


def missed_by_incremental(
    staged_replies: DataFrame, fact_sends_df: DataFrame, lookback_days: int = 14, landed: DataFrame | None = None
) -> DataFrame:
    """Inbound messages a full refresh has but the daily runs never loaded, with their window."""
    full_keys = fact_replies(staged_replies.drop("landed_at"), fact_sends_df).select("reply_id")
    missed = incremental_windows(staged_replies, lookback_days, landed).filter(~F.col("loaded"))
    return missed.join(full_keys, "reply_id", "left_semi").select(
        "reply_id", "received_on", "first_landed_at", "window_start"
    )
