"""Named jobs of the warehouse, each a function of (session, raw-input folder).

Each returns a DataFrame over the raw inputs found at ``root``. Jobs that read the
same relations share one build per session and folder (see ``warehouse_for``), so
history, dimensions and facts are built and stored once and then read back.
"""

from __future__ import annotations

import concurrent.futures as cf
import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions.columns import wall_clock
from mailyard.operators import campaigns, facts, history, incremental, marts, quality, staging
from mailyard.plans.warehouse import Warehouse, catch_up_sends, warehouse_for, write_table
from mailyard.session import fresh_folder
from mailyard.sources import copies
from mailyard.sources.raw import RawInputs

TIME_TRAVEL_AT = dt.datetime(2027, 1, 1)
INCREMENTAL_CUTOFF = dt.datetime(2027, 3, 1)
REPORTED_AT = dt.datetime(2027, 3, 1)
COMPARED_AT = dt.datetime(2027, 9, 1)
UPSERT_BATCH_FROM = dt.date(2027, 2, 1)
LOOKBACK_DAYS = 14
TODAY = dt.date(2028, 1, 1)
CALENDAR_END = dt.date(2027, 12, 31)


# Landed copies and staging.


def read_latest_copy(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Raw keys of the newest listing and status copies (as of ``as_of`` when given)."""
    raw = RawInputs.from_folder(spark, root)
    return copies.latest_copy_keys(raw.listing_files, raw.mailbox_status_files, as_of)


def land_raw_copies(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land both raw files, one copy per load date, and return the kept rows.

    Each file is written under ``target`` partitioned by load date with dynamic
    overwrite, all raw columns kept; the returned rows show the key columns.
    """
    raw = RawInputs.from_folder(spark, root)
    target = target or fresh_folder(spark, "landed")
    copies.land_raw(raw.listing_files, os.path.join(target, "listing_files"))
    copies.land_raw(raw.mailbox_status_files, os.path.join(target, "mailbox_status_files"))
    return copies.landed_copy_rows(raw.listing_files, raw.mailbox_status_files)


def stage_leads(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).stg_leads


def stage_lead_status(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).stg_lead_status


def stage_sends(spark: SparkSession, root: str) -> DataFrame:
    """Staged sends; lines with a bad date token go to the build's quarantine."""
    w = warehouse_for(spark, root)
    w.quarantine
    return w.stg_sends


def stage_replies(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    w.quarantine
    return w.stg_replies


def load_seeds(spark: SparkSession, root: str) -> DataFrame:
    raw = RawInputs.from_folder(spark, root)
    return staging.load_seeds(raw.campaigns, raw.message_types)


def malformed_log_lines(spark: SparkSession, root: str) -> DataFrame:
    raw = RawInputs.from_folder(spark, root)
    return staging.malformed_lines(raw.send_lines, "sends").unionByName(
        staging.malformed_lines(raw.reply_lines, "replies")
    )


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Log lines staging rejected, per log, landing date and raw text, for correction at the source."""
    w = warehouse_for(spark, root)
    return (
        w.quarantine.groupBy("log", F.to_date("landed_at").alias("landed_on"), "line")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


# History and dimensions.


def snapshot_leads(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).snap_leads.select(
        "slug", "valid_from", "valid_to", "tier", "contact_email", "email_confidence", "verify_result", "status", "rating"
    )


def leads_with_status(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    return history.leads_with_status(w.stg_leads, w.stg_lead_status).select("slug", "contact_email", "tier", "status")


def close_deleted_leads(spark: SparkSession, root: str) -> DataFrame:
    return history.closed_by_deletion(warehouse_for(spark, root).snap_leads)


DIM_LEAD_COLUMNS = [
    "lead_key",
    "slug",
    "name",
    "tier",
    "contact_email",
    "email_confidence",
    "verify_result",
    "status",
    "rating",
    "review_count",
    "launched_on",
    "category_count",
    "has_ai_signal",
    "declares_protected_customer_data",
    "valid_from",
    "valid_to",
    "is_current",
]


def build_dim_lead(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).dim_lead.select(*DIM_LEAD_COLUMNS)


def build_dim_campaign(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).dim_campaign


def leads_as_of(spark: SparkSession, root: str, at: dt.datetime = TIME_TRAVEL_AT) -> DataFrame:
    return history.leads_as_of(warehouse_for(spark, root).dim_lead, at)


def shared_mailboxes(spark: SparkSession, root: str) -> DataFrame:
    """Addresses used by two or more listings, with the listing each resolves to."""
    w = warehouse_for(spark, root)
    leads = w.stg_leads.filter(F.col("contact_email").isNotNull())
    shared = (
        leads.groupBy("contact_email")
        .agg(F.countDistinct("slug").alias("listings"), F.min("slug").alias("first_slug"))
        .filter(F.col("listings") >= 2)
    )
    named = (
        w.stg_lead_status.filter(F.col("contact_email").isNotNull())
        .groupBy("contact_email")
        .agg(F.min("slug").alias("status_slug"))
    )
    return shared.join(named, "contact_email", "left").select("contact_email", "listings", "first_slug", "status_slug")


def lead_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """Listing churn per landed copy: new, changed, returned and deleted leads, and open versions."""
    w = warehouse_for(spark, root)
    return history.version_changes_by_copy(w.snap_leads, w.raw.listing_files)


def check_one_current_version(spark: SparkSession, root: str) -> DataFrame:
    return history.current_version_counts(warehouse_for(spark, root).dim_lead)


# Facts.


def classify_sends(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    return facts.classify_sends(w.stg_sends, w.message_types).select(
        "send_id", "message_type", "campaign_id", "touch_number"
    )


def resolve_lead_for_address(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    return facts.resolve_addresses(facts.mailed_addresses(w.stg_sends), w.stg_lead_status, w.stg_leads)


def point_in_time_lead_version(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    sends = w.stg_sends.filter(F.col("send_id").isNotNull()).select("send_id", "sent_on", "address").distinct()
    resolved = facts.resolve_addresses(facts.mailed_addresses(w.stg_sends), w.stg_lead_status, w.stg_leads)
    versioned = facts.lead_version_for_sends(sends, resolved, w.dim_lead)
    return versioned.select("send_id", "slug", "sent_on", "lead_key", "matched")


def build_fact_sends(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).fact_sends


def attribute_replies(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).fact_replies.select("reply_id", "send_id")


def build_fact_replies(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).fact_replies


def unattributed_replies(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    return facts.unattributed_replies(w.fact_replies, w.fact_sends)


def address_first_touch_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Replies received before their address's first touch-1 send, with the gap in days."""
    w = warehouse_for(spark, root)
    return facts.first_touch_gaps(w.fact_replies, w.fact_sends)


# Incremental loads.


def load_sends_incremental(spark: SparkSession, root: str, state: str | None = None, full_refresh: bool = False) -> DataFrame:
    """What each landing date changed in the sends fact, kept as a table and brought up to date run by run.

    ``state`` is the folder that keeps the fact between calls; a call takes in only the dates
    that landed since the last one. ``full_refresh`` builds the fact again from every line.
    """
    return catch_up_sends(spark, RawInputs.from_folder(spark, root), state or fresh_folder(spark, "sends-by-day"), full_refresh).changes()


def _replies_before(w: Warehouse, cutoff: dt.datetime) -> DataFrame:
    before = w.raw.reply_lines.filter(F.col("landed_at") < wall_clock(cutoff))
    return facts.fact_replies(staging.stage_replies(before), w.fact_sends)


def reply_lookback_window(spark: SparkSession, root: str) -> DataFrame:
    """Staged replies the next run must reprocess, for a target loaded before the cutoff."""
    w = warehouse_for(spark, root)
    target = _replies_before(w, INCREMENTAL_CUTOFF)
    window = incremental.lookback_window(w.stg_replies, target, "received_on", LOOKBACK_DAYS)
    return window.select("reply_id", "received_on")


def upsert_replies_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Merge a month of late-window replies into a target stored before the cutoff."""
    w = warehouse_for(spark, root)
    path = fresh_folder(spark, "fact_replies_upsert")
    incremental.write_partitioned(incremental.with_partition(_replies_before(w, INCREMENTAL_CUTOFF)), path, dynamic=False)
    batch = w.fact_replies.filter(F.col("received_on") >= F.lit(UPSERT_BATCH_FROM))
    merged = incremental.merge_into_table(spark, path, batch, "reply_id")
    return merged.select("reply_id", "send_id", "received_on", "kind", "is_human_reply", "days_to_reply")


def load_replies_incremental(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The replies table after one daily run per landing date of the inbox log.

    ``state`` is the folder that keeps the table between calls; a call loads only the
    dates that landed since the last one. Without it a new table is made.
    """
    w = warehouse_for(spark, root)
    staged = staging.stage_replies(w.raw.reply_lines, keep=["landed_at"])
    state = state or fresh_folder(spark, "replies-by-day")
    loaded = incremental.catch_up_replies(spark, state, staged, w.fact_sends, LOOKBACK_DAYS, w.raw.reply_lines)
    return loaded.select("reply_id", "send_id", "lead_key", "received_on", "kind", "is_human_reply", "days_to_reply")


def incremental_vs_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    staged = staging.stage_replies(w.raw.reply_lines, keep=["landed_at"])
    return incremental.missed_by_incremental(staged, w.fact_sends, LOOKBACK_DAYS, w.raw.reply_lines)


# Marts and reports.


def week_spine(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    return marts.week_spine(w.fact_sends, w.fact_replies, w.dim_date)


def first_contacts_by_week(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    return marts.first_contacts_by_week(w.fact_sends, w.dim_date)


def weekly_funnel(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).mart_weekly_funnel


def reply_rate_by_message_type(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).mart_reply_rate_by_message_type


def funnel_stages(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    return marts.funnel_stages(w.stg_leads, w.stg_lead_status, w.mart_weekly_funnel, w.mart_reply_rate_by_message_type)


def first_touch_per_lead(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).first_touch


def label_replied(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    return marts.label_replied(w.first_touch, w.fact_replies)


def ml_training_set(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).mart_ml_training_set


def send_batches(spark: SparkSession, root: str) -> DataFrame:
    return marts.send_batches(warehouse_for(spark, root).fact_sends)


def reply_rate_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    return marts.reply_rate_by_campaign(w.fact_sends, w.fact_replies, w.dim_campaign)


def reply_rate_by_send_week(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    return marts.reply_rate_by_send_week(w.fact_sends, w.fact_replies)


def send_bounce_rate_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """First-touch sends, bounces and deliveries per recipient mail domain and campaign."""
    return marts.bounce_rate_by_domain(warehouse_for(spark, root).fact_sends)


def reply_latency_by_message_type(spark: SparkSession, root: str) -> DataFrame:
    return marts.reply_latency_by_message_type(warehouse_for(spark, root).fact_replies)


def approx_mailed_addresses_by_week(spark: SparkSession, root: str) -> DataFrame:
    return marts.approx_mailed_addresses_by_week(warehouse_for(spark, root).fact_sends)


def approx_days_to_reply_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return marts.approx_days_to_reply_quantiles(warehouse_for(spark, root).fact_replies)


def export_marts_csv(spark: SparkSession, root: str, target: str | None = None, single_file: bool = False) -> DataFrame:
    """Write the three marts and the campaign dimension as sorted CSV files with headers."""
    from mailyard.sources.files import export_csv, read_csv_table

    w = warehouse_for(spark, root)
    target = target or fresh_folder(spark, "exports")
    outputs = [
        ("weekly_funnel", w.mart_weekly_funnel, ["week_start"], None),
        ("reply_rate_by_message_type", w.mart_reply_rate_by_message_type, ["first_sent_on"], None),
        ("ml_training_set", w.mart_ml_training_set, ["sent_on", "slug"], None),
        (
            "build_dim_campaign",
            w.dim_campaign,
            ["first_sent_on"],
            ["campaign_id", "campaign_name", "variant", "call_to_action", "touches", "first_sent_on"],
        ),
    ]
    counts = []
    for name, df, order, cols in outputs:
        export_csv(df, os.path.join(target, name), order, cols, single_file)
        written = read_csv_table(spark, os.path.join(target, name), df.select(cols or df.columns).schema)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("export"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Running the campaigns.


def follow_ups_due(spark: SparkSession, root: str) -> DataFrame:
    """Unanswered sequences with the message type to send next."""
    w = warehouse_for(spark, root)
    return campaigns.follow_ups_due(w.fact_sends, w.fact_replies, w.message_types)


def compare_campaigns(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    return campaigns.compare_campaigns(w.fact_sends, w.fact_replies)


def follow_up_payoff(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    return campaigns.follow_up_payoff(w.fact_sends, w.fact_replies)


def reply_waiting_curve(spark: SparkSession, root: str, as_of: dt.date = CALENDAR_END) -> DataFrame:
    w = warehouse_for(spark, root)
    return campaigns.reply_waiting_curve(w.fact_sends, w.fact_replies, as_of)


def outreach_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    return campaigns.outreach_by_publisher(w.dim_lead, w.fact_sends, w.fact_replies)


def weekly_funnel_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each week's counts filled up as log lines landed."""
    w = warehouse_for(spark, root)
    sends = staging.stage_sends(w.raw.send_lines, keep=["landed_at"])
    replies = staging.stage_replies(w.raw.reply_lines, keep=["landed_at"])
    return campaigns.weekly_funnel_revisions(w.fact_sends, w.fact_replies, sends, replies, w.dim_date)


def refresh_mailbox_status(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the next status export as CSV with a header, and return it."""
    from mailyard.sources.files import export_csv

    w = warehouse_for(spark, root)
    status = write_table(campaigns.next_mailbox_status(w.stg_leads, w.stg_lead_status, w.stg_sends), fresh_folder(spark, "next-status"))
    export_csv(status, target or fresh_folder(spark, "mailbox-status-export"), ["contact_email"])
    return status


def full_refresh_daily_build(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a replies fact left by daily loads in full, and show what each week of the funnel gained."""
    w = warehouse_for(spark, root)
    path = fresh_folder(spark, "replies-to-refresh")
    staged = staging.stage_replies(w.raw.reply_lines, keep=["landed_at"])
    daily = incremental.replayed_incremental_load(staged, w.fact_sends, LOOKBACK_DAYS, w.raw.reply_lines)
    incremental.write_partitioned(incremental.with_partition(daily), path, dynamic=False)
    before = write_table(marts.weekly_funnel(w.fact_sends, spark.read.parquet(path), w.dim_date), fresh_folder(spark, "funnel-before"))
    refreshed = incremental.load_replies(spark, path, w.stg_replies, w.fact_sends, LOOKBACK_DAYS, full_refresh=True)
    return campaigns.funnel_gain(before, marts.weekly_funnel(w.fact_sends, refreshed, w.dim_date))


# Data checks.


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(warehouse_for(spark, root).relations())


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(warehouse_for(spark, root).relations())


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_accepted_values(warehouse_for(spark, root).relations())


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_relationships(warehouse_for(spark, root).relations())


def check_send_counts_match_log(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    return quality.check_row_counts_match(w.fact_sends, w.stg_sends)


def check_funnel_sums_match_facts(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse_for(spark, root)
    return quality.check_funnel_sums(w.mart_weekly_funnel, w.fact_sends, w.fact_replies)


def check_no_future_replies(spark: SparkSession, root: str, today: dt.date = TODAY) -> DataFrame:
    return quality.check_no_future_dates(warehouse_for(spark, root).stg_replies, today)


def check_replies_follow_sends(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_replies_follow_sends(warehouse_for(spark, root).fact_replies)


def table_tests(w: Warehouse, today: dt.date = TODAY) -> dict[tuple[str, str], DataFrame]:
    return {
        ("build_fact_sends", "check_send_counts_match_log"): quality.check_row_counts_match(w.fact_sends, w.stg_sends),
        ("weekly_funnel", "check_funnel_sums_match_facts"): quality.check_funnel_sums(
            w.mart_weekly_funnel, w.fact_sends, w.fact_replies
        ),
        ("build_dim_lead", "check_one_current_version"): history.current_version_counts(w.dim_lead),
        ("stage_replies", "check_no_future_replies"): quality.check_no_future_dates(w.stg_replies, today),
        ("build_fact_replies", "check_replies_follow_sends"): quality.check_replies_follow_sends(w.fact_replies),
    }


def check_report(spark: SparkSession, root: str) -> DataFrame:
    """Every check of the build in one report, written with the build."""
    w = warehouse_for(spark, root)
    report = quality.check_report(w.relations(), table_tests(w))
    return write_table(report, w.path("check_report"))


def fingerprint_relations(spark: SparkSession, root: str) -> DataFrame:
    return quality.fingerprints(warehouse_for(spark, root).relations())


def compare_runs(spark: SparkSession, root: str) -> DataFrame:
    """Build twice from the same inputs and compare fingerprints relation by relation."""
    before = quality.fingerprints(Warehouse.from_folder(spark, root).relations())
    before = write_table(before, fresh_folder(spark, "fingerprints"))
    after = quality.fingerprints(Warehouse.from_folder(spark, root).relations())
    return quality.compare_fingerprints(before, after)


def daily_build(spark: SparkSession, root: str, state: str | None = None, full_refresh: bool = False) -> DataFrame:
    """The daily build, from raw files to the check report.

    ``state`` is the folder kept between days: landed raw copies, of which a run adds
    the new ones and from which it builds, the lead history (advanced by the copies landed since the last run) and both
    facts, of which only the rows that something new can affect are worked out again. Dimensions
    and marts are rebuilt in a fresh build folder each run. Without ``state`` a new one is made, so the
    run is a first run. ``full_refresh`` rebuilds both facts from every line, to
    recover messages that landed after their window. Returns the check report, with the number of log lines
    each staging job quarantined.
    """
    state = state or fresh_folder(spark, "daily")
    w = Warehouse(
        spark,
        RawInputs.from_folder(spark, root).landed_under(os.path.join(state, "landed")),
        history_folder=os.path.join(state, "history"),
        sends_folder=os.path.join(state, "fact_sends"),
        replies_folder=os.path.join(state, "fact_replies"),
        lookback_days=LOOKBACK_DAYS,
        full_refresh=full_refresh,
    )
    for name in ["quarantine", "dim_date", "dim_campaign", "dim_lead", "fact_sends", "fact_replies"]:
        getattr(w, name)
    for name in ["mart_weekly_funnel", "mart_reply_rate_by_message_type", "mart_ml_training_set"]:
        getattr(w, name)
    report = quality.check_report(w.relations(), table_tests(w))
    quarantined = w.quarantine.groupBy("log").agg(F.count(F.lit(1)).alias("failures")).select(
        F.when(F.col("log") == "sends", F.lit("stage_sends")).otherwise(F.lit("stage_replies")).alias("relation"),
        F.lit("quarantined_lines").alias("check"),
        "failures",
    )
    return write_table(report.unionByName(quarantined), w.path("check_report"))


def first_build(spark: SparkSession, files: str, as_of: dt.datetime, target: str | None = None) -> Warehouse:
    """The first build of a new installation, from the folder ``files`` with its source files.

    There is one copy of everything, landed at ``as_of``, so the history has one open version
    for each listing. Raw tables, dimensions, facts and marts are written under ``target``.
    """
    target = target or fresh_folder(spark, "first-build")
    w = Warehouse(spark, RawInputs.from_source_files(spark, files, as_of, os.path.join(target, "raw")), os.path.join(target, "build"), publish=False)
    w.relations()
    return w


def rebuild_from_landed_copies(
    spark: SparkSession, root: str, as_of: dt.datetime = REPORTED_AT, landed: str | None = None
) -> DataFrame:
    """The weekly funnel as a build at ``as_of`` reported it, to reproduce a number of that day.

    Built from the copies landed by day under ``landed`` (landed there first if missing) and
    the log lines, each only if it had landed by then. Later landings change nothing, and
    neither tables nor views of the current build are touched.
    """
    raw = RawInputs.from_folder(spark, root).landed_under(landed or fresh_folder(spark, "landed"))
    return Warehouse(spark, raw.as_of(as_of), publish=False).mart_weekly_funnel


COMPARED_KEYS = {
    "build_dim_lead": "lead_key",
    "build_fact_sends": "send_id",
    "build_fact_replies": "reply_id",
    "weekly_funnel": "week_start",
    "reply_rate_by_message_type": "message_type",
    "ml_training_set": "slug",
}


def changed_rows_between_builds(
    spark: SparkSession, root: str, before: dt.datetime = REPORTED_AT, after: dt.datetime = COMPARED_AT, landed: str | None = None
) -> DataFrame:
    """Every row that differs between the builds of two days, and in which columns.

    For finding the cause when two fingerprints or two reported numbers disagree. Both
    builds come from the landed copies, as in ``rebuild_from_landed_copies``.
    """
    raw = RawInputs.from_folder(spark, root).landed_under(landed or fresh_folder(spark, "landed"))
    builds = [Warehouse(spark, raw.as_of(day), publish=False).relations() for day in (before, after)]
    return quality.changes_between(*builds, COMPARED_KEYS)


# Reply-propensity model.

RAN_AT = dt.datetime(2027, 12, 31, 12, 0, 0)
FOLDS = 5
ROUNDS = 100


# Streaming over the logs as they land.
