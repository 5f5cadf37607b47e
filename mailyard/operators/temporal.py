"""Temporal joins: "the latest candidate on or before this day" for every event.

Spark has no as-of join, and the two obvious encodings fail at scale: an equi-join
on the key with a ``<=`` condition pairs every event with every earlier candidate,
and one window over the key puts a hot key (a shared mailbox can hold a third of
all rows) into a single task.

The join here works on *days*. Candidates are first reduced to one per
(key, day); events contribute only their distinct (key, day) pairs. Both are
tiny next to the inputs and are built by aggregations with map-side combine, so a
hot key costs nothing extra. A window over the key then carries the latest
candidate forward across those day rows (one row per active day of a key, a
calendar-bounded count), and the events pick their answer up with an equi-join
on (key, day), which adaptive execution can split when one key-day is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.functions.columns import midnight


def asof_on_or_before(
    events: DataFrame,
    candidates: DataFrame,
    key: str,
    event_day: str,
    candidate_day: str,
    value: Column,
    same_day: str = "min",
    out: str = "match",
) -> DataFrame:
    """Add column ``out``: the candidate value of the latest day <= the event's day.

    ``value`` is a struct over candidate columns. Among candidates of the same key
    and day, ``same_day`` picks the smallest (``"min"``) or greatest (``"max"``)
    struct, so the first struct field is the tie-break. Events whose key or day is
    null, or with no candidate on or before their day, get null.
    """
    pick = F.min if same_day == "min" else F.max
    per_day = (
        candidates.filter(F.col(key).isNotNull() & F.col(candidate_day).isNotNull())
        .groupBy(F.col(key).alias("_k"), F.col(candidate_day).alias("_d"))
        .agg(pick(value).alias("_v"))
        .withColumn("_is_event_day", F.lit(False))
    )
    valid = F.col(key).isNotNull() & F.col(event_day).isNotNull()
    event_days = (
        events.filter(valid)
        .select(F.col(key).alias("_k"), F.col(event_day).alias("_d"))
        .distinct()
        .withColumn("_v", F.lit(None).cast(per_day.schema["_v"].dataType))
        .withColumn("_is_event_day", F.lit(True))
    )
    # Candidate rows sort before event rows of the same day, so a same-day
    # candidate counts as "on or before".
    w = (
        Window.partitionBy("_k")
        .orderBy("_d", "_is_event_day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    answers = (
        per_day.unionByName(event_days)
        .select("_k", "_d", "_is_event_day", F.last("_v", ignorenulls=True).over(w).alias(out))
        .filter("_is_event_day")
        .drop("_is_event_day")
    )
    matched = events.join(
        answers,
        (F.col(key) == F.col("_k")) & (F.col(event_day) == F.col("_d")),
        "left",
    )
    return matched.drop("_k", "_d")


def version_in_force(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_day: str,
    version_start: str,
    version_id: str,
    out_id: str = "lead_key",
    out_how: str = "matched",
) -> DataFrame:
    """For each event, the version of its key in force at midnight of its day.

    In force means the greatest ``version_start`` at or before that midnight; when
    the event predates every version of its key, the earliest version is used and
    ``out_how`` says ``earliest`` instead of ``in_force``. Version ends are ignored,
    so an event in a deletion gap takes the version that was closed. Events whose
    key has no version are dropped.

    A key has at most one version for each landed copy, so its versions fit in one row, and
    events meet them in a single join.
    """
    version = F.struct(F.col(version_start).alias("start"), F.col(version_id).alias("id"))
    by_key = versions.groupBy(F.col(key).alias("_k")).agg(F.sort_array(F.collect_list(version)).alias("_versions"))
    begun = F.filter("_versions", lambda v: v["start"] <= midnight(event_day))
    joined = events.join(by_key, F.col(key) == F.col("_k")).withColumn("_in_force", F.try_element_at(begun, F.lit(-1)))
    return joined.select(
        *[F.col(c) for c in events.columns],
        F.coalesce("_in_force", F.col("_versions")[0])["id"].alias(out_id),
        F.when(F.col("_in_force").isNotNull(), F.lit("in_force")).otherwise(F.lit("earliest")).alias(out_how),
    )
