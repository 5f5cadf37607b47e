"""Type 2 history of leads and the lead dimension built on it.

A snapshot run compares the open versions of the history with one landed copy of
the listing file. A new slug opens a version; a change in a tracked column closes
the open version and opens another; a slug missing from the copy has its open
version closed, and a slug that comes back opens a new one. Untracked columns keep
the values of the copy that opened the version. A slug with conflicting rows in a
copy is quarantined for that run and keeps its state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyard.functions.columns import pipe_key, wall_clock
from mailyard.operators.key_filter import likely_matches
from mailyard.operators.staging import STAGED_LEAD_COLUMNS
from mailyard.session import stored_once

TRACKED_COLUMNS = ["tier", "contact_email", "email_confidence", "verify_result", "status"]
VALUE_COLUMNS = [c for c in STAGED_LEAD_COLUMNS if c != "slug"] + ["status"]
HISTORY_COLUMNS = ["slug", *VALUE_COLUMNS, "valid_from", "valid_to"]


class SnapshotRejected(ValueError):
    """A snapshot run that would break the history (its time is not after the newest version)."""


def status_by_address(staged_status: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One status per address: the smallest status text among its rows."""
    keys = (extra_keys or []) + ["contact_email"]
    return (
        staged_status.filter(F.col("contact_email").isNotNull())
        .groupBy(*keys)
        .agg(F.min("status").alias("status"))
    )


def leads_with_status(staged_leads: DataFrame, staged_status: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Every staged lead row with its outreach status, ``none`` when its address has none.

    Statuses are reduced to one per address before the join, so a lead row never
    fans out and the join stays one row per lead row. They are stored first, so the rows
    of a mailbox that very many leads share can be split over tasks.
    """
    keys = (extra_keys or []) + ["contact_email"]
    return with_status(staged_leads, stored_once(status_by_address(staged_status, extra_keys), "status-by-address"), keys)


def with_status(leads: DataFrame, status: DataFrame, keys: list[str]) -> DataFrame:
    return leads.join(status, keys, "left").withColumn("status", F.coalesce("status", F.lit("none")))


def empty_history(source: DataFrame) -> DataFrame:
    """A history with no versions, typed like one built from ``source``."""
    no_time = F.lit(None).cast("timestamp_ntz")
    return source.select(
        "slug", *VALUE_COLUMNS, no_time.alias("valid_from"), no_time.alias("valid_to")
    ).where(F.lit(False))


def source_by_slug(source: DataFrame) -> DataFrame:
    """One row per slug of a snapshot source: its values, or null when it conflicts.

    Rows identical after staging count once. Comparing the smallest and greatest
    row of a slug tells conflicting rows apart with one aggregation that combines
    map-side, instead of collecting the rows of a slug.
    """
    row = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    per_slug = source.groupBy("slug").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    return per_slug.select("slug", F.when(same, F.col("_lo")).alias("_new"), (~same).alias("_conflict"))


def newest_version_start(history: DataFrame):
    return history.agg(F.max("valid_from")).first()[0]


def snapshot_run(history: DataFrame, source: DataFrame, as_of: dt.datetime, check: bool = True) -> DataFrame:
    """Apply one snapshot run at ``as_of`` to ``history``; returns the new history.

    ``source`` holds one copy of the staged leads with their status (columns of
    ``HISTORY_COLUMNS`` without the validity bounds). Closed versions pass through
    untouched; only open versions meet the source, in one full outer join on slug.
    """
    if check:
        newest = newest_version_start(history)
        if newest is not None and as_of <= newest:
            raise SnapshotRejected(f"snapshot at {as_of} is not later than the newest version at {newest}")
    at = wall_clock(as_of)
    closed = history.filter(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
    open_rows = history.filter(F.col("valid_to").isNull()).select(
        F.col("slug").alias("_oslug"), F.struct(*[F.col(c) for c in HISTORY_COLUMNS]).alias("_old")
    )
    src = source_by_slug(source)
    j = open_rows.join(src, F.col("_oslug") == F.col("slug"), "full_outer")

    has_old = F.col("_old").isNotNull()
    has_src = F.col("slug").isNotNull()
    conflict = F.coalesce(F.col("_conflict"), F.lit(False))
    tracked_old = F.struct(*[F.col("_old")[c] for c in TRACKED_COLUMNS])
    tracked_new = F.struct(*[F.col("_new")[c] for c in TRACKED_COLUMNS])
    changed = has_src & ~conflict & ~tracked_old.eqNullSafe(tracked_new)
    close_old = has_old & (~has_src | changed)
    open_new = has_src & ~conflict & (~has_old | changed)

    old_out = F.when(
        has_old,
        F.struct(
            *[F.col("_old")[c].alias(c) for c in HISTORY_COLUMNS if c != "valid_to"],
            F.when(close_old, at).otherwise(F.col("_old")["valid_to"]).alias("valid_to"),
        ),
    )
    new_out = F.when(
        open_new,
        F.struct(
            F.col("slug").alias("slug"),
            *[F.col("_new")[c].alias(c) for c in VALUE_COLUMNS],
            at.alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        ),
    )
    touched = j.select(F.explode(F.filter(F.array(old_out, new_out), lambda x: x.isNotNull())).alias("_v")).select("_v.*")
    return closed.unionByName(touched)



def dim_lead(history: DataFrame) -> DataFrame:
    """One row per lead version with its surrogate key, bounds and current flag."""
    return history.select(
        lead_key("valid_from"),
        "slug",
        *VALUE_COLUMNS,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def lead_key(version_start: str):
    """The key of a lead version: a hash of its slug and its start as ``yyyy-MM-dd HH:mm:ss`` (a fraction only when it is not zero)."""
    return pipe_key("slug", F.col(version_start).cast("string")).alias("lead_key")


def version_keys(changes: DataFrame) -> DataFrame:
    """Slug, start and key of every version that ``changes`` opens (see ``version_changes``)."""
    opened = changes.filter(F.col("conflicting_rows").isNull())
    return opened.select("slug", F.col("landed_at").alias("valid_from"), lead_key("landed_at"))


def leads_as_of(dim: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of every lead valid at ``at``; deleted or unseen leads are absent."""
    t = wall_clock(at)
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return dim.filter(valid).select("slug", "lead_key", "tier", "contact_email", "status", "valid_from")


def closed_by_deletion(history: DataFrame) -> DataFrame:
    """Versions closed because their slug was missing from a copy, and whether it came back.

    A version closed by a change is followed by a version of the same slug opening
    at the same instant; one closed by deletion is not. Its ``valid_to`` is the time
    of the first copy without the slug.
    """
    starts = history.select(F.col("slug").alias("_s"), F.col("valid_from").alias("_start"))
    closed = history.filter(F.col("valid_to").isNotNull()).select("slug", "valid_from", "valid_to")
    reopened_at_close = closed.join(
        starts, (F.col("slug") == F.col("_s")) & (F.col("_start") == F.col("valid_to")), "left_anti"
    )
    later = (
        history.groupBy(F.col("slug").alias("_s")).agg(F.max("valid_from").alias("_last_start"))
    )
    return reopened_at_close.join(later, F.col("slug") == F.col("_s"), "left").select(
        "slug",
        "valid_from",
        "valid_to",
        F.coalesce(F.col("_last_start") > F.col("valid_to"), F.lit(False)).alias("returned"),
    )


def current_version_counts(dim: DataFrame) -> DataFrame:
    """Slugs whose number of open versions is not one (among slugs with any)."""
    return (
        dim.filter(F.col("is_current"))
        .groupBy("slug")
        .agg(F.count(F.lit(1)).alias("current_versions"))
        .filter(F.col("current_versions") != 1)
    )


def digest(columns: list[str]):
    """One number for the values of a row, to compare it with the few other rows of its slug."""
    parts = []
    for c in columns:
        value = F.to_json(c) if c == "categories" else F.col(c)
        parts += [F.col(c).isNull(), value]
    return F.xxhash64(*parts)


def replay_history(sources: DataFrame, quarantine: bool = False, status: DataFrame | None = None) -> DataFrame:
    """The history that snapshot runs over every copy in ``sources`` would leave, in one pass.

    ``sources`` holds the snapshot source rows of all copies, with ``landed_at``
    naming the copy; with ``status`` (see ``status_by_address``) they come without one and get it from there.

    With ``quarantine``, the same pass also returns the quarantined (slug, copy)
    pairs: rows with ``conflicting_rows`` set, ``valid_from`` the copy time and
    every value null; version rows have ``conflicting_rows`` null.
    """
    changes = stored_once(version_changes(sources, status), "version-bounds")
    versions = version_values(sources, changes)
    if not quarantine:
        return versions
    held = changes.filter(F.col("conflicting_rows").isNotNull())
    held = held.select("slug", F.col("landed_at").alias("valid_from"), "conflicting_rows")
    return versions.withColumn("conflicting_rows", F.lit(None).cast("long")).unionByName(held, allowMissingColumns=True)


def version_changes(sources: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Where the versions of a replay open and close, without their values (see ``version_bounds``).

    Most rows repeat the copy before, so digests of the rows tell which of them open a version.
    Few addresses have a status: only their rows meet ``status``, which should be stored, and
    what they find there joins the digests by slug.
    """
    given = [c for c in VALUE_COLUMNS if c != "status" or status is None]
    tracked = [c for c in TRACKED_COLUMNS if c != "status"]
    known = F.lit(None).cast("string").alias("status") if status is not None else F.col("status")
    rows = sources.select("landed_at", "slug", digest(given).alias("_row"), digest(tracked).alias("_tracked"), known)
    if status is not None:
        keys = ["landed_at", "contact_email"]
        found = likely_matches(sources.select("slug", *keys), status, keys).join(status, keys)
        rows = rows.unionByName(found.select("landed_at", "slug", "status"), allowMissingColumns=True)
    return version_bounds(rows, sources.select("landed_at").distinct())


def version_values(sources: DataFrame, changes: DataFrame) -> DataFrame:
    """The versions that ``changes`` opens, with their values from ``sources``.

    Only rows that open a version are moved, and of these only the columns that are read later.
    """
    given = [c for c in VALUE_COLUMNS if c != "status"]
    key = F.struct("slug", "landed_at").alias("_key")
    opened = changes.filter(F.col("conflicting_rows").isNull())
    values = likely_matches(sources.select("slug", "landed_at", *given), opened, ["slug", "landed_at"])
    # Rows of one key are equal here: a slug with differing rows in a copy opens nothing.
    return (
        values.select(key, *given)
        .join(opened.select(key, "status", "valid_to"), "_key")
        .dropDuplicates(["_key"])
        .select("_key.slug", *VALUE_COLUMNS, F.col("_key.landed_at").alias("valid_from"), "valid_to")
    )


def version_bounds(rows: DataFrame, copy_times: DataFrame) -> DataFrame:
    """Where versions open and close: (slug, landed_at, status, valid_to, conflicting_rows).

    ``rows`` has the digests ``_row`` and ``_tracked`` of each source row, and its status; a status
    can also come in a row of its own, without digests. Each slug's
    rows are laid out along the copy sequence and a window over the slug finds
    where versions open and close: a version opens on a present row whose tracked
    values differ from the previous present row, or when the slug was missing from
    a copy in between; it closes at the first later copy that opens a version or
    lacks the slug. A quarantined (conflicting) row neither opens nor closes
    anything; it is returned with ``conflicting_rows`` set. A slug's rows number at most the copies, so its window stays small,
    and the copy sequence is one row per copy, broadcast.
    """
    order = Window.orderBy("landed_at")
    copy_seq = copy_times.select(
        "landed_at",
        F.row_number().over(order).alias("_idx"),
        F.lead("landed_at").over(order).alias("_next_copy"),
    )
    # One shuffle, by slug: the dedupe, the per-copy conflict count and the
    # windows below all run on that partitioning.
    per_copy = (
        rows.repartition("slug")
        .groupBy("slug", "landed_at")
        .agg(F.countDistinct("_row").alias("_n"), F.min("_tracked").alias("_tracked"), F.coalesce(F.min("status"), F.lit("none")).alias("status"))
    )
    present = F.col("_n") == 1
    placed = per_copy.join(F.broadcast(copy_seq), "landed_at").withColumn("_t", F.when(present, F.struct("_tracked", "status")))
    by_slug = Window.partitionBy("slug").orderBy("_idx")
    before = by_slug.rowsBetween(Window.unboundedPreceding, -1)
    after = by_slug.rowsBetween(1, Window.unboundedFollowing)
    whole = by_slug.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev_idx = F.lag("_idx").over(by_slug)
    gap = prev_idx.isNotNull() & ((F.col("_idx") - prev_idx) > 1)
    step1 = placed.select(
        "*",
        gap.alias("_gap"),
        F.lag("_next_copy").over(by_slug).alias("_gap_time"),
    ).withColumn("_gaps", F.sum(F.col("_gap").cast("int")).over(by_slug.rowsBetween(Window.unboundedPreceding, 0)))
    prev = F.last(F.when(present, F.struct(F.col("_t").alias("t"), F.col("_gaps").alias("g"))), ignorenulls=True).over(before)
    step2 = step1.withColumn("_prev", prev)
    opens = present & (
        F.col("_prev").isNull()
        | (F.col("_gaps") > F.col("_prev.g"))
        | ~F.col("_t").eqNullSafe(F.col("_prev.t"))
    )
    step3 = step2.withColumn("_opens", opens)
    event = F.when(F.col("_gap"), F.col("_gap_time")).when(F.col("_opens"), F.col("landed_at"))
    step4 = step3.withColumn("_event", event).select(
        "*",
        F.first("_event", ignorenulls=True).over(after).alias("_next_event"),
        F.last("_next_copy").over(whole).alias("_after_last"),
    )
    return step4.filter(F.col("_opens") | ~present).select(
        "slug",
        "landed_at",
        "status",
        F.when(F.col("_opens"), F.coalesce("_next_event", "_after_last")).alias("valid_to"),
        F.when(~present, F.col("_n")).alias("conflicting_rows"),
    )


def split_replay(replayed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The versions and the quarantine (landed_at, slug, distinct_rows) of a replay with quarantine."""
    versions = replayed.filter(F.col("conflicting_rows").isNull()).drop("conflicting_rows")
    return versions, held_back(replayed.withColumn("landed_at", F.col("valid_from")))


def held_back(changes: DataFrame) -> DataFrame:
    """The slugs that a copy has conflicting rows for, as (landed_at, slug, distinct_rows)."""
    return changes.filter(F.col("conflicting_rows").isNotNull()).select("landed_at", "slug", F.col("conflicting_rows").alias("distinct_rows"))


def run_quarantine(source: DataFrame, as_of) -> DataFrame:
    """Slugs a single snapshot run quarantines, as (landed_at, slug, distinct_rows)."""
    distinct_rows = source.select("slug", *VALUE_COLUMNS).dropDuplicates()
    return (
        distinct_rows.groupBy("slug")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("distinct_rows") > 1)
        .select(wall_clock(as_of).alias("landed_at"), "slug", "distinct_rows")
    )


def version_changes_by_copy(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Per copy time in ``landed``: leads first seen, tracked changes, returns and deletions, zeros if none.

    ``open_after`` is the number of open versions once the copy is applied. Each
    slug's versions are compared with the one before (a window over a slug's few
    versions); the per-copy totals are one row per copy, so the running count over
    them is small.
    """
    by_slug = Window.partitionBy("slug").orderBy("valid_from")
    prev_end = F.lag("valid_to").over(by_slug)
    has_prev = F.lag("valid_from").over(by_slug).isNotNull()
    opened = history.select(
        F.col("valid_from").alias("landed_at"),
        F.when(~has_prev, F.lit("new")).when(prev_end == F.col("valid_from"), F.lit("changed")).otherwise(F.lit("returned")).alias("how"),
    )
    starts = history.select(F.col("slug").alias("_s"), F.col("valid_from").alias("_start"))
    deleted = (
        history.filter(F.col("valid_to").isNotNull())
        .join(starts, (F.col("slug") == F.col("_s")) & (F.col("_start") == F.col("valid_to")), "left_anti")
        .select(F.col("valid_to").alias("landed_at"), F.lit("deleted").alias("how"))
    )
    counts = (
        opened.unionByName(deleted)
        .groupBy("landed_at")
        .agg(
            *[F.sum((F.col("how") == F.lit(h)).cast("long")).alias(name) for h, name in
              [("new", "new_leads"), ("changed", "changed"), ("returned", "returned"), ("deleted", "deleted")]]
        )
    )
    counts = landed.select("landed_at").distinct().join(counts, "landed_at", "left").fillna(0)
    running = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.col("new_leads") + F.col("returned") - F.col("deleted")
    return counts.select(
        "landed_at", "new_leads", "changed", "returned", "deleted", F.sum(net).over(running).cast("long").alias("open_after")
    )
