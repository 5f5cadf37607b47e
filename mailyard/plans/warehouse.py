"""The warehouse of one build: every relation, built on first use and stored once.

Staged relations are lazy views over the raw inputs. History, dimensions, facts
and marts are written as replaced Parquet tables under the build's own folder
and read back, which cuts lineage and lets every later relation reuse them.
"""

from __future__ import annotations

import datetime as dt
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailyard.operators import facts, history, incremental, marts, staging
from mailyard.functions.columns import wall_clock
from mailyard.operators.sends_upkeep import SendsFact
from mailyard.operators.key_filter import likely_matches
from mailyard.session import STORED_CODEC, fresh_folder, read_if_present, stored_once
from mailyard.sources import copies
from mailyard.sources.raw import RawInputs, input_state


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a replaced Parquet table at ``path`` and return the stored copy."""
    df.write.mode("overwrite").option("compression", STORED_CODEC).parquet(path)
    return df.sparkSession.read.parquet(path)


def snapshot_source(listing_files: DataFrame, status_files: DataFrame, landed_at: dt.datetime) -> DataFrame:
    """One copy of the staged leads, each with its status from the status copy of the same time."""
    leads = staging.stage_leads(copies.copy_at(listing_files, landed_at))
    status = staging.stage_lead_status(copies.copy_at(status_files, landed_at))
    return history.leads_with_status(leads, status)


def snapshot_sources(listing_files: DataFrame, status_files: DataFrame) -> DataFrame:
    """Snapshot source rows of every landed copy at once, tagged by ``landed_at``."""
    leads = staging.stage_leads(listing_files, keep=["landed_at"])
    status = staging.stage_lead_status(status_files, keep=["landed_at"])
    return history.leads_with_status(leads, status, extra_keys=["landed_at"])


def staged_copies(listing_files: DataFrame, status_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The staged leads of every landed copy, and the status of each address in every copy, both tagged by ``landed_at``."""
    leads = staging.stage_leads(listing_files, keep=["landed_at"])
    status = history.status_by_address(staging.stage_lead_status(status_files, keep=["landed_at"]), ["landed_at"])
    return leads, stored_once(status, "status-by-address")


def replay_copies(listing_files: DataFrame, status_files: DataFrame) -> DataFrame:
    """The history and quarantine of every landed copy, worked out in one pass (see ``replay_history``)."""
    leads, status = staged_copies(listing_files, status_files)
    return history.replay_history(leads, quarantine=True, status=status)


def advance_history(
    spark: SparkSession, listing_files: DataFrame, status_files: DataFrame, folder: str, backfill: bool = True
) -> DataFrame:
    """Bring the stored history under ``folder`` up to the newest landed copy.

    Each run adds ``versions/run=N``, split into the versions it closed and those open
    after it, so closed versions are written once and later runs read only open ones.
    ``quarantine/run=N`` has the slugs it held back. ``applied/run=N`` lists the copies it
    applied and is written last: a run without it never happened, and the next call does
    it again. With no stored history and ``backfill``, all copies are replayed in one pass as the
    first run; otherwise each new copy is a run of its own. Only new copies are staged.
    A copy that lands with a time before one already applied is rejected.
    """
    at = lambda part, run: os.path.join(folder, part, f"run={run:05d}")
    done = read_if_present(spark, os.path.join(folder, "applied"))
    log = [] if done is None else done.select("run", "landed_at").collect()  # one row per copy
    runs, applied = sorted({r.run for r in log}), sorted(r.landed_at for r in log)
    new = [t for t in copies.copy_times(listing_files) if t not in applied]
    if not new and not applied:
        raise ValueError("the listing file has no landed copy")
    if new and applied and new[0] < applied[-1]:
        raise history.SnapshotRejected(f"the copy of {new[0]} landed after that of {applied[-1]} was applied")

    staged = staging.stage_leads(listing_files).withColumn("status", F.lit("none"))
    columns = history.empty_history(staged).schema
    stored_columns = T.StructType([*columns, T.StructField("run", T.IntegerType()), T.StructField("state", T.StringType())])

    def versions(*states: str) -> DataFrame:
        stored = spark.read.schema(stored_columns).parquet(os.path.join(folder, "versions"))
        closed = (F.col("state") == "closed") & F.col("run").isin(runs)
        still_open = (F.col("state") == "open") & (F.col("run") == runs[-1])
        return stored.filter((closed | still_open) & F.col("state").isin(*states)).select(*columns.names)

    def commit(result: DataFrame, held: DataFrame, times: list[dt.datetime]) -> None:
        run = runs[-1] + 1 if runs else 0
        state = F.when(F.col("valid_to").isNull(), F.lit("open")).otherwise(F.lit("closed"))
        result.withColumn("state", state).write.mode("overwrite").option("compression", STORED_CODEC).partitionBy("state").parquet(at("versions", run))
        held.write.mode("overwrite").parquet(at("quarantine", run))
        spark.createDataFrame([(t,) for t in times], "landed_at timestamp_ntz").coalesce(1).write.parquet(at("applied", run))
        runs.append(run)

    if new:
        if applied:
            later = F.col("landed_at") > wall_clock(applied[-1])
            listing_files, status_files = listing_files.filter(later), status_files.filter(later)
        if backfill and not applied:
            leads, status = staged_copies(listing_files, status_files)
            changes = stored_once(history.version_changes(leads, status), "version-bounds")
            commit(history.version_values(leads, changes), history.held_back(changes), new)
        else:
            pending = fresh_folder(spark, "pending_copies")
            snapshot_sources(listing_files, status_files).write.partitionBy("landed_at").parquet(pending)
            for landed_at in new:
                source = spark.read.parquet(pending).filter(F.col("landed_at") == wall_clock(landed_at)).drop("landed_at")
                before = versions("open") if runs else history.empty_history(source)
                commit(history.snapshot_run(before, source, landed_at), history.run_quarantine(source, landed_at), [landed_at])
    return versions("open", "closed")


def catch_up_sends(spark: SparkSession, raw: RawInputs, folder: str, full_refresh: bool = False) -> SendsFact:
    """Bring the sends fact under ``folder`` up to the newest landing, each date seeing only what had landed by its end.

    Dates between two copies share the listings that addresses belong to, so they are taken
    in together, and only a date with a new copy starts another run. The lead history is kept
    beside the fact and takes in all new copies first: a later copy never changes where earlier
    versions start, so each run reads those that had started by its own copy.
    """
    fact = SendsFact(spark, os.path.join(folder, "sends"))
    done = {d.run_date for r in fact.log for d in r.dates}
    copy_dates = set(copies.landing_dates(raw.listing_files, raw.mailbox_status_files))
    runs: list[list[dt.date]] = []
    for date in copies.landing_dates(raw.listing_files, raw.mailbox_status_files, raw.send_lines):
        if date in done:
            continue
        if not runs or date in copy_dates:
            runs.append([])
        runs[-1].append(date)
    if full_refresh and not runs:
        runs = [[max(done)]]
    has_copies = bool(runs) and copies.latest_landed_at(raw.listing_files) is not None
    leads_so_far = advance_history(spark, raw.listing_files, raw.mailbox_status_files, os.path.join(folder, "history")) if has_copies else None
    for dates in runs:
        seen = raw.as_of(dt.datetime.combine(dates[-1], dt.time.max))
        copied_at = copies.latest_landed_at(seen.listing_files), copies.latest_landed_at(seen.mailbox_status_files)
        leads = staging.stage_leads(copies.copy_at(seen.listing_files, copied_at[0]))
        status = staging.stage_lead_status(copies.copy_at(seen.mailbox_status_files, copied_at[1]))
        if copied_at[0] is None:
            versions = history.empty_history(leads.withColumn("status", F.lit("none")))
        else:
            versions = leads_so_far.filter(F.col("valid_from") <= wall_clock(copied_at[0]))
        refresh = full_refresh and dates is runs[-1]
        fact = fact.advance(seen.send_lines, dates, raw.message_types, status, leads, history.dim_lead(versions), copied_at, refresh)
    return fact


class Warehouse:
    """All relations of one build over one set of raw inputs."""

    def __init__(
        self,
        spark: SparkSession,
        raw: RawInputs,
        folder: str | None = None,
        history_folder: str | None = None,
        replies_folder: str | None = None,
        lookback_days: int = 14,
        full_refresh: bool = False,
        publish: bool = True,
        sends_folder: str | None = None,
    ):
        """``history_folder``, ``sends_folder`` and ``replies_folder`` name state kept between daily runs.

        With a history folder the lead history is advanced copy by copy from its
        stored state; without, it is replayed from every copy in one pass. With a
        sends folder only sends that something new can affect are worked out again. With a
        replies folder the replies fact is loaded incrementally with the lookback;
        without, it is rebuilt in full. ``full_refresh`` replaces both stored
        facts by ones built from every line, which later loads continue from. Staged
        relations become temporary views only if ``publish`` is set.
        """
        self.spark = spark
        self.raw = raw
        self.folder = folder or fresh_folder(spark, "build")
        self.history_folder = history_folder
        self.replies_folder = replies_folder
        self.sends_folder = sends_folder
        self.lookback_days = lookback_days
        self.full_refresh = full_refresh
        self.publish = publish
        self._tables: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, folder: str | None = None) -> "Warehouse":
        return cls(spark, RawInputs.from_folder(spark, root), folder)

    def _stored(self, name: str, build) -> DataFrame:
        with self._lock:
            if name not in self._tables:
                self._tables[name] = write_table(build(), os.path.join(self.folder, name))
            return self._tables[name]

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    # Latest copies and staging. Staged relations are stored once per build and
    # published as temporary views under their names; every later job reads the
    # stored copy instead of parsing the raw text again.

    @property
    def listing_copy(self) -> DataFrame:
        return copies.latest_copy(self.raw.listing_files)

    @property
    def status_copy(self) -> DataFrame:
        return copies.latest_copy(self.raw.mailbox_status_files)

    def _view(self, name: str, build) -> DataFrame:
        df = self._stored(name, build)
        if self.publish:
            df.createOrReplaceTempView(name)
        return df

    @property
    def stg_leads(self) -> DataFrame:
        return self._view("stg_leads", lambda: staging.stage_leads(self.listing_copy))

    @property
    def stg_lead_status(self) -> DataFrame:
        return self._view("stg_lead_status", lambda: staging.stage_lead_status(self.status_copy))

    @property
    def stg_sends(self) -> DataFrame:
        return self._view("stg_sends", lambda: staging.stage_sends(self.raw.send_lines))

    @property
    def stg_replies(self) -> DataFrame:
        return self._view("stg_replies", lambda: staging.stage_replies(self.raw.reply_lines))

    @property
    def campaigns(self) -> DataFrame:
        return self.raw.campaigns

    @property
    def message_types(self) -> DataFrame:
        return self.raw.message_types

    # Stored relations.

    @property
    def quarantine(self) -> DataFrame:
        """Log lines rejected by staging for an invalid date token, with their log."""
        return self._stored(
            "quarantine",
            lambda: staging.rejected_lines(self.raw.send_lines, "sends").unionByName(
                staging.rejected_lines(self.raw.reply_lines, "replies")
            ),
        )

    @property
    def lead_changes(self) -> DataFrame:
        """Where lead versions open and close over all landed copies; slugs held back in a copy are stored beside it."""
        with self._lock:
            if "lead_changes" not in self._tables:
                copied = staged_copies(self.raw.listing_files, self.raw.mailbox_status_files)
                write_table(history.held_back(self._stored("lead_changes", lambda: history.version_changes(*copied))), self.path("snapshot_quarantine"))
            return self._tables["lead_changes"]

    @property
    def snap_leads(self) -> DataFrame:
        if not self.history_folder:
            return self.dim_lead.select(*history.HISTORY_COLUMNS)
        with self._lock:
            if "snap_leads" not in self._tables:
                self._tables["snap_leads"] = advance_history(
                    self.spark, self.raw.listing_files, self.raw.mailbox_status_files, self.history_folder
                )
            return self._tables["snap_leads"]

    @property
    def dim_lead(self) -> DataFrame:
        return self._stored("dim_lead", lambda: history.dim_lead(self.snap_leads) if self.history_folder else self._replayed_leads())

    def _replayed_leads(self, changes: DataFrame | None = None) -> DataFrame:
        leads = staging.stage_leads(self.raw.listing_files, keep=["landed_at"])
        return history.dim_lead(history.version_values(leads, self.lead_changes if changes is None else changes))

    def lead_versions_of(self, wanted: DataFrame) -> DataFrame:
        """The lead versions that ``wanted`` names by ``lead_key``, and few others, for a join by that key.

        If the lead dimension isn't stored yet, only these versions, and of them only the
        columns that the job reads, are fetched from the listings.
        """
        if self.history_folder or "dim_lead" in self._tables:
            return likely_matches(self.dim_lead, wanted, ["lead_key"])
        changes = self.lead_changes.withColumn("lead_key", history.lead_key("landed_at"))
        return self._replayed_leads(stored_once(likely_matches(changes, wanted, ["lead_key"]).drop("lead_key"), "wanted-versions"))

    @property
    def lead_version_keys(self) -> DataFrame:
        """Slug, start and key of every lead version, which need no other column of the listings."""
        return self.dim_lead if self.history_folder else history.version_keys(self.lead_changes)

    @property
    def dim_date(self) -> DataFrame:
        return self._stored("dim_date", lambda: marts.dim_date(self.spark))

    @property
    def dim_campaign(self) -> DataFrame:
        return self._stored("dim_campaign", lambda: staging.dim_campaign(self.campaigns))

    @property
    def fact_sends(self) -> DataFrame:
        if self.sends_folder:
            with self._lock:
                if "fact_sends" not in self._tables:
                    self._tables["fact_sends"] = self._advance_sends()
                return self._tables["fact_sends"]
        return self._stored(
            "fact_sends",
            lambda: facts.fact_sends(self.stg_sends, self.message_types, self.stg_lead_status, self.stg_leads, self.lead_version_keys),
        )

    def _advance_sends(self) -> DataFrame:
        raw = self.raw
        copied_at = copies.latest_landed_at(raw.listing_files), copies.latest_landed_at(raw.mailbox_status_files)
        dates = copies.landing_dates(raw.listing_files, raw.mailbox_status_files, raw.send_lines)
        fact = SendsFact(self.spark, self.sends_folder)
        return fact.advance(
            raw.send_lines, dates, self.message_types, self.stg_lead_status, self.stg_leads, self.dim_lead, copied_at, self.full_refresh
        ).fact()

    @property
    def replies_keyed(self) -> DataFrame:
        return self._stored("replies_keyed", lambda: facts.replies_by_key(self.stg_replies))

    @property
    def fact_replies(self) -> DataFrame:
        if self.replies_folder:
            return self._stored("fact_replies", self._load_replies)
        return self._stored(
            "fact_replies",
            lambda: facts.fact_replies_from_keyed(self.replies_keyed, likely_matches(self.fact_sends, self.replies_keyed, ["address"])),
        )

    def _load_replies(self) -> DataFrame:
        answered = likely_matches(self.fact_sends, self.stg_replies, ["address"])
        loaded = incremental.load_replies(self.spark, self.replies_folder, self.stg_replies, answered, self.lookback_days, self.full_refresh)
        return loaded.select(*facts.FACT_REPLIES_COLUMNS)

    @property
    def mart_weekly_funnel(self) -> DataFrame:
        return self._stored(
            "mart_weekly_funnel", lambda: marts.weekly_funnel(self.fact_sends, self.fact_replies, self.dim_date)
        )

    @property
    def mart_reply_rate_by_message_type(self) -> DataFrame:
        return self._stored(
            "mart_reply_rate_by_message_type",
            lambda: marts.reply_rate_by_message_type(self.fact_sends, self.fact_replies),
        )

    @property
    def first_touch(self) -> DataFrame:
        return marts.first_touch_per_lead(self.fact_sends)

    @property
    def mart_ml_training_set(self) -> DataFrame:
        return self._stored("mart_ml_training_set", self._training_set)

    def _training_set(self) -> DataFrame:
        first_touch = stored_once(self.first_touch, "first-touches")
        return marts.ml_training_set(first_touch, self.lead_versions_of(first_touch), self.fact_replies)

    def relations(self) -> dict[str, DataFrame]:
        """Every relation of the build by name, in build order."""
        return {
            "stage_leads": self.stg_leads,
            "stage_lead_status": self.stg_lead_status,
            "stage_sends": self.stg_sends,
            "stage_replies": self.stg_replies,
            "snapshot_leads": self.snap_leads,
            "build_dim_lead": self.dim_lead,
            "build_dim_date": self.dim_date,
            "build_dim_campaign": self.dim_campaign,
            "build_fact_sends": self.fact_sends,
            "build_fact_replies": self.fact_replies,
            "weekly_funnel": self.mart_weekly_funnel,
            "reply_rate_by_message_type": self.mart_reply_rate_by_message_type,
            "ml_training_set": self.mart_ml_training_set,
            "campaigns": self.campaigns,
            "message_types": self.message_types,
        }


_BUILDS: dict[tuple[str, str], tuple[str, Warehouse]] = {}
_BUILDS_LOCK = threading.Lock()


def warehouse_for(spark: SparkSession, root: str) -> Warehouse:
    """The build over the raw inputs at ``root`` for this session, reused until an input file changes."""
    key = (spark.sparkContext.applicationId, os.path.abspath(root) if "://" not in root else root)
    state = input_state(spark, root)
    with _BUILDS_LOCK:
        if key not in _BUILDS or _BUILDS[key][0] != state:
            _BUILDS[key] = (state, Warehouse.from_folder(spark, root))
        return _BUILDS[key][1]
