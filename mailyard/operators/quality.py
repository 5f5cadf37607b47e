"""Data checks of a build, the check report, and rerun fingerprints.

Every check returns its violations as a DataFrame; an empty result passes. Row
checks of one relation are evaluated together in a single aggregation over it, so
the report scans each relation once for them, however many columns it checks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.functions.columns import count_where
from mailyard.operators.key_filter import likely_matches
from mailyard.session import stored_once

TIERS = ["A", "B", "C", "SKIP"]
CONFIDENCE_LEVELS = ["HIGH", "MED", "LOW", "NONE"]
VERIFY_RESULTS = ["ok", "catch_all", "invalid"]
OUTREACH_STATUSES = ["sent", "unsent", "queued", "bounced"]
INBOUND_KINDS = ["reply", "auto-ack", "redirect", "close"]

UNIQUE_KEYS = [
    ("stage_leads", "slug"),
    ("stage_lead_status", "contact_email"),
    ("stage_sends", "send_id"),
    ("stage_replies", "reply_id"),
    ("campaigns", "campaign_id"),
    ("message_types", "message_type"),
    ("build_dim_lead", "lead_key"),
    ("build_dim_date", "date_day"),
    ("build_dim_campaign", "campaign_id"),
    ("build_fact_sends", "send_id"),
    ("build_fact_replies", "reply_id"),
    ("weekly_funnel", "week_start"),
    ("reply_rate_by_message_type", "message_type"),
    ("ml_training_set", "slug"),
]

REQUIRED_COLUMNS = [
    ("stage_leads", ["slug"]),
    ("stage_lead_status", ["contact_email", "slug"]),
    ("stage_sends", ["send_id", "sent_on", "address", "bounced"]),
    ("stage_replies", ["reply_id", "received_on", "address"]),
    ("build_dim_lead", ["lead_key", "slug", "valid_from", "is_current"]),
    (
        "build_fact_sends",
        ["send_id", "lead_key", "campaign_id", "date_day", "message_type", "touch_number", "bounced", "delivered"],
    ),
    ("build_fact_replies", ["reply_id", "send_id", "lead_key", "is_human_reply", "days_to_reply"]),
    ("weekly_funnel", ["emails_sent", "human_replies"]),
    ("ml_training_set", ["slug", "replied", "campaign_id"]),
]

# Accepted lists; a list given as (relation, column) is the set of values found there.
ACCEPTED_VALUES = [
    ("stage_leads", "tier", TIERS),
    ("stage_leads", "email_confidence", CONFIDENCE_LEVELS),
    ("stage_leads", "verify_result", VERIFY_RESULTS),
    ("stage_lead_status", "status", OUTREACH_STATUSES),
    ("build_dim_lead", "status", OUTREACH_STATUSES + ["none"]),
    ("stage_sends", "message_type", ("message_types", "message_type")),
    ("stage_replies", "kind", INBOUND_KINDS),
    ("build_fact_replies", "kind", INBOUND_KINDS),
]

RELATIONSHIPS = [
    ("stage_sends", "address", "stage_leads", "contact_email"),
    ("stage_replies", "address", "stage_sends", "address"),
    ("message_types", "campaign_id", "campaigns", "campaign_id"),
    ("build_fact_sends", "lead_key", "build_dim_lead", "lead_key"),
    ("build_fact_sends", "campaign_id", "build_dim_campaign", "campaign_id"),
    ("build_fact_sends", "date_day", "build_dim_date", "date_day"),
    ("build_fact_replies", "send_id", "build_fact_sends", "send_id"),
    ("build_fact_replies", "lead_key", "build_dim_lead", "lead_key"),
    ("build_fact_replies", "date_day", "build_dim_date", "date_day"),
]


def _as_text(c: str):
    return F.col(c).cast("string")


def repeated_values(df: DataFrame, relation: str, column: str) -> DataFrame:
    """Non-null values of ``column`` held by two or more rows."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(_as_text(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(relation).alias("relation"), F.lit(column).alias("column"), "value", "occurrences")
    )


def check_unique(relations: dict[str, DataFrame], keys: Iterable[tuple[str, str]] = UNIQUE_KEYS) -> DataFrame:
    parts = [repeated_values(relations[r], r, c) for r, c in keys]
    return _union(parts)


def null_counts(df: DataFrame, relation: str, columns: list[str]) -> DataFrame:
    """Null rows of each required column, all counted in one pass over the relation."""
    counts = df.agg(*[count_where(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("null_rows")) for c in columns])
    return counts.select(F.lit(relation).alias("relation"), F.inline(pairs))


def check_not_null(relations: dict[str, DataFrame], required=REQUIRED_COLUMNS) -> DataFrame:
    parts = [null_counts(relations[r], r, cols) for r, cols in required]
    return _union(parts).filter(F.col("null_rows") > 0)


def _accepted(relations: dict[str, DataFrame], accepted) -> DataFrame | list[str]:
    if isinstance(accepted, tuple):
        rel, col = accepted
        return relations[rel].select(F.col(col).alias("_ok")).filter(F.col("_ok").isNotNull()).distinct()
    return accepted


def unaccepted_values(df: DataFrame, relation: str, column: str, accepted) -> DataFrame:
    """Non-null values outside the accepted list (exact text), with their row counts."""
    values = df.filter(F.col(column).isNotNull()).select(_as_text(column).alias("value"))
    if isinstance(accepted, DataFrame):
        failing = values.join(accepted, F.col("value") == F.col("_ok"), "left_anti")
    else:
        failing = values.filter(~F.col("value").isin(list(accepted)))
    return failing.groupBy("value").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column"), "value", "rows"
    )


def check_accepted_values(relations: dict[str, DataFrame], lists=ACCEPTED_VALUES) -> DataFrame:
    parts = [unaccepted_values(relations[r], r, c, _accepted(relations, a)) for r, c, a in lists]
    return _union(parts)


def orphans(child: DataFrame, relation: str, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-null child values with no equal parent value, with the child rows holding them."""
    values = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    keys = parent.select(F.col(field).alias("_p")).filter(F.col("_p").isNotNull()).distinct()
    return values.join(keys, F.col("_v") == F.col("_p"), "left_anti").select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column"), F.col("_v").cast("string").alias("value"), "rows"
    )


def check_relationships(relations: dict[str, DataFrame], pairs=RELATIONSHIPS) -> DataFrame:
    parts = [orphans(relations[c], c, cc, relations[p], pc) for c, cc, p, pc in pairs]
    return _union(parts)


def check_row_counts_match(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """One row with both counts when the fact lost or duplicated staged rows."""
    a = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    b = staged.agg(F.count(F.lit(1)).alias("staging_rows"))
    return a.crossJoin(b).filter(F.col("fact_rows") != F.col("staging_rows"))


def check_funnel_sums(weekly: DataFrame, fact_sends: DataFrame, fact_replies: DataFrame) -> DataFrame:
    """One row when weekly sums of sends or human replies differ from the facts."""
    zero = F.lit(0).cast("long")
    m = weekly.agg(
        F.coalesce(F.sum("emails_sent"), zero).cast("long").alias("emails_sent"),
        F.coalesce(F.sum("human_replies"), zero).cast("long").alias("human_replies"),
    )
    s = fact_sends.agg(F.count(F.lit(1)).alias("sends"))
    r = fact_replies.agg(count_where(F.col("is_human_reply")).alias("replies"))
    return (
        m.crossJoin(s)
        .crossJoin(r)
        .filter((F.col("emails_sent") != F.col("sends")) | (F.col("human_replies") != F.col("replies")))
        .select("emails_sent", "sends", "human_replies", "replies")
    )


def check_no_future_dates(staged_replies: DataFrame, today: dt.date) -> DataFrame:
    return staged_replies.filter(F.col("received_on") > F.lit(today)).select("reply_id", "received_on")


def check_replies_follow_sends(fact_replies: DataFrame) -> DataFrame:
    return fact_replies.filter(F.col("days_to_reply") < 0).select("reply_id", "days_to_reply")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_check_counts(df: DataFrame, relation: str, required: list[str], accepted: list[tuple[str, list[str]]]) -> DataFrame:
    """Failing-row counts of a relation's not-null and listed accepted-values checks, in one pass."""
    checks = [(f"not_null:{c}", F.col(c).isNull()) for c in required] + [
        (f"accepted_values:{c}", F.col(c).isNotNull() & ~_as_text(c).isin(list(values))) for c, values in accepted
    ]
    counts = df.agg(*[count_where(cond).alias(f"_c{i}") for i, (_, cond) in enumerate(checks)])
    pairs = F.array(
        *[F.struct(F.lit(name).alias("check"), F.col(f"_c{i}").alias("failures")) for i, (name, _) in enumerate(checks)]
    )
    return counts.select(F.lit(relation).alias("relation"), F.inline(pairs))


def check_report(relations: dict[str, DataFrame], table_tests: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Every check of the build, passing ones included: relation, check, failures.

    ``table_tests`` maps (relation, check name) to the violations of a table test.
    For a uniqueness check the failures are the repeated values; for the others,
    the failing rows. The not-null and listed accepted-values checks of a relation
    share one aggregation over it.
    """
    parts = []
    for r, c in UNIQUE_KEYS:
        rep = repeated_values(relations[r], r, c)
        parts.append(rep.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(r).alias("relation"), F.lit(f"unique:{c}").alias("check"), "failures"
        ))
    required = {r: cols for r, cols in REQUIRED_COLUMNS}
    listed: dict[str, list] = {}
    for r, c, a in ACCEPTED_VALUES:
        if isinstance(a, tuple):
            bad = unaccepted_values(relations[r], r, c, _accepted(relations, a))
            parts.append(bad.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("failures")).select(
                F.lit(r).alias("relation"), F.lit(f"accepted_values:{c}").alias("check"), "failures"
            ))
        else:
            listed.setdefault(r, []).append((c, a))
    for r in list(dict.fromkeys(list(required) + list(listed))):
        parts.append(row_check_counts(relations[r], r, required.get(r, []), listed.get(r, [])))
    for ch, cc, p, pc in RELATIONSHIPS:
        bad = orphans(relations[ch], ch, cc, relations[p], pc)
        parts.append(bad.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("failures")).select(
            F.lit(ch).alias("relation"), F.lit(f"relationships:{cc}").alias("check"), "failures"
        ))
    for (rel, name), violations in table_tests.items():
        parts.append(violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(rel).alias("relation"), F.lit(name).alias("check"), "failures"
        ))
    return _union(parts)


def row_hash(df: DataFrame):
    """A 60-bit number per row from the md5 of its JSON text, nulls written out.

    Writing nulls keeps a null apart from empty text and from a missing field.
    """
    as_json = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return F.conv(F.substring(F.md5(as_json), 1, 15), 16, 10).cast("decimal(38,0)")


def fingerprint(df: DataFrame, relation: str) -> DataFrame:
    """Row count and an order-independent content hash of a relation.

    The hash is a sum of row hashes: it ignores order and partitioning, and, unlike
    XOR, a repeated row changes it.
    """
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_hash(df)).alias("_h")).select(
        F.lit(relation).alias("relation"),
        "rows",
        F.coalesce(F.col("_h").cast("string"), F.lit("0")).alias("content_hash"),
    )


def fingerprints(relations: dict[str, DataFrame]) -> DataFrame:
    return _union([fingerprint(df, name) for name, df in relations.items()])


def compare_fingerprints(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per relation, both row counts and whether counts and hashes agree."""
    b = before.select("relation", F.col("rows").alias("rows_before"), F.col("content_hash").alias("_hb"))
    a = after.select("relation", F.col("rows").alias("rows_after"), F.col("content_hash").alias("_ha"))
    j = b.join(a, "relation", "full_outer")
    same = (
        F.col("rows_before").isNotNull()
        & F.col("rows_after").isNotNull()
        & (F.col("rows_before") == F.col("rows_after"))
        & F.col("_hb").isNotNull()
        & (F.col("_hb") == F.col("_ha"))
    )
    return j.select("relation", "rows_before", "rows_after", F.coalesce(same, F.lit(False)).alias("identical"))


def _digest(df: DataFrame, columns: list[str]):
    """One number for the values of a row; a null differs from any value and keeps its place."""
    kinds = dict(df.dtypes)
    value = lambda c: F.to_json(c) if kinds[c].startswith("array") else F.col(c)
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), value(c))])


def changed_rows(before: DataFrame, after: DataFrame, relation: str, key: str) -> DataFrame:
    """Rows of a relation that only one of two builds has, or whose values differ, by its unique key.

    Columns: relation, row_key (as text), change (added, removed or changed) and
    changed_columns, in code-point order. Two nulls are equal; null and empty text are not.
    Most rows are alike, so digests of the rows meet first, and values only follow for keys
    whose digests differ.
    """
    columns = sorted(set(before.columns) & set(after.columns))
    sides = {"_before": before, "_after": after}
    same_key = F.col("_before_key").eqNullSafe(F.col("_after_key"))

    b, a = [df.select(F.col(key).alias(f"{side}_key"), _digest(df, columns).alias(side)) for side, df in sides.items()]
    change = F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "removed").otherwise("changed")
    found = b.join(a, same_key, "full_outer").where(~F.col("_before").eqNullSafe(F.col("_after")))
    found = stored_once(found.select(F.coalesce("_before_key", "_after_key").alias(key), change.alias("change")), "differing-keys")

    one_sided = found.where("change != 'changed'").withColumn("changed_columns", F.array().cast("array<string>"))
    keys = found.where("change = 'changed'")
    b, a = [likely_matches(df, keys, [key]).select(F.col(key).alias(f"{side}_key"), F.struct(*columns).alias(side)) for side, df in sides.items()]
    differing = [F.when(~F.col("_before")[c].eqNullSafe(F.col("_after")[c]), F.lit(c)) for c in columns]
    changed = b.join(a, same_key).select(F.col("_before_key").alias(key), F.lit("changed").alias("change"), F.array_compact(F.array(*differing)).alias("changed_columns"))
    return one_sided.unionByName(changed.where(F.size("changed_columns") > 0)).select(
        F.lit(relation).alias("relation"), F.col(key).cast("string").alias("row_key"), "change", "changed_columns"
    )


def changes_between(before: dict[str, DataFrame], after: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """``changed_rows`` of every relation that ``keys`` names, with its key."""
    return _union([changed_rows(before[name], after[name], name, key) for name, key in keys.items()])
