"""The two facts: one row per email sent and one row per inbound message.

Sends are classified by message type, resolved to a listing through today's
staged files, and tied to the lead version in force on the send date. Inbound
messages are credited to the latest first-touch send to the same address on or
before the day they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.operators.key_filter import likely_matches
from mailyard.operators.temporal import asof_on_or_before, version_in_force
from mailyard.session import stored_once

FACT_SENDS_COLUMNS = [
    "send_id",
    "lead_key",
    "slug",
    "campaign_id",
    "date_day",
    "sent_on",
    "message_type",
    "touch_number",
    "address",
    "bounced",
    "delivered",
    "message_id",
]

FACT_REPLIES_COLUMNS = [
    "reply_id",
    "send_id",
    "lead_key",
    "slug",
    "campaign_id",
    "date_day",
    "received_on",
    "kind",
    "is_human_reply",
    "address",
    "message_type",
    "sent_on",
    "days_to_reply",
]


def classify_sends(staged_sends: DataFrame, message_types: DataFrame) -> DataFrame:
    """Staged sends with campaign and touch number; types not in the lookup drop out.

    The lookup is a hand-kept seed of a few rows: the planner broadcasts it from
    its file statistics, so the sends are never shuffled for this join.
    """
    lookup = message_types.select("message_type", "campaign_id", "touch_number")
    return staged_sends.join(lookup, "message_type", "inner")


def resolve_addresses(addresses: DataFrame, staged_status: DataFrame, staged_leads: DataFrame) -> DataFrame:
    """Resolve each address to one listing: the status file's first, else the listings'.

    Each side is reduced to one smallest slug per address before joining, with
    map-side combine, so a mailbox shared by thousands of listings stays one row.
    """
    by_status = (
        staged_status.filter(F.col("contact_email").isNotNull())
        .groupBy(F.col("contact_email").alias("address"))
        .agg(F.min("slug").alias("_status_slug"))
    )
    by_listing = (
        staged_leads.filter(F.col("contact_email").isNotNull())
        .groupBy(F.col("contact_email").alias("address"))
        .agg(F.min("slug").alias("_listing_slug"))
    )
    joined = addresses.join(by_status, "address", "left").join(by_listing, "address", "left")
    via = (
        F.when(F.col("_status_slug").isNotNull(), F.lit("status"))
        .when(F.col("_listing_slug").isNotNull(), F.lit("listing"))
    )
    return joined.select(
        "address", F.coalesce("_status_slug", "_listing_slug").alias("slug"), via.alias("via")
    )


def address_listings(staged_status: DataFrame, staged_leads: DataFrame) -> DataFrame:
    """The listing that each known address resolves to, as (address, slug)."""
    every = staged_status.select(F.col("contact_email").alias("address")).union(staged_leads.select("contact_email"))
    known = every.filter(F.col("address").isNotNull()).distinct()
    return resolve_addresses(known, staged_status, staged_leads).select("address", "slug")


def mailed_addresses(staged_sends: DataFrame) -> DataFrame:
    return staged_sends.filter(F.col("address").isNotNull()).select("address").distinct()


def lead_version_for_sends(sends: DataFrame, resolved: DataFrame, dim_lead: DataFrame) -> DataFrame:
    """Sends with their resolved slug and the lead version in force on the send date."""
    with_slug = sends.join(resolved.select("address", "slug"), "address", "inner").filter(F.col("slug").isNotNull())
    versions = dim_lead.select("slug", "valid_from", "lead_key")
    return version_in_force(with_slug, versions, "slug", "sent_on", "valid_from", "lead_key")


def fact_sends(
    staged_sends: DataFrame,
    message_types: DataFrame,
    staged_status: DataFrame,
    staged_leads: DataFrame,
    dim_lead: DataFrame,
) -> DataFrame:
    """The sends fact: one row per email with lead version, campaign and delivery flag.

    Unknown message types and addresses that resolve to no versioned lead drop out;
    sends dated outside the calendar stay. The listing and the lead version hang on the
    address and the day alone, so they are worked out for these, and the sends themselves
    move only once. ``staged_sends`` is read twice and should be stored.
    """
    sends = classify_sends(staged_sends.filter(F.col("send_id").isNotNull()), message_types)
    days = sends.select("address", "sent_on").distinct()
    resolved = stored_once(resolve_addresses(mailed_addresses(sends), staged_status, staged_leads), "resolved-addresses")
    versions = likely_matches(dim_lead.select("slug", "valid_from", "lead_key"), resolved, ["slug"])
    placed = lead_version_for_sends(days, resolved, versions).select("address", "sent_on", "slug", "lead_key")
    # Lines sharing a key are one email: a bounce if any line says so, with the smallest Message-ID.
    # The key hashes date, type and address, so grouping by it needs no other partitioning than the join.
    by_key = sends.repartition("address", "sent_on").groupBy("address", "sent_on", "send_id").agg(
        F.min("message_type").alias("message_type"),
        F.min("campaign_id").alias("campaign_id"),
        F.min("touch_number").alias("touch_number"),
        F.max("bounced").alias("bounced"),
        F.min("message_id").alias("message_id"),
    )
    return by_key.join(placed, ["address", "sent_on"]).select(
        "send_id",
        "lead_key",
        "slug",
        "campaign_id",
        F.col("sent_on").alias("date_day"),
        "sent_on",
        "message_type",
        "touch_number",
        "address",
        "bounced",
        (~F.col("bounced")).alias("delivered"),
        "message_id",
    )


def replies_by_key(staged_replies: DataFrame) -> DataFrame:
    """One row per non-null reply_id: repeated inbox lines are one message."""
    return (
        staged_replies.filter(F.col("reply_id").isNotNull())
        .groupBy("reply_id")
        .agg(
            F.min("received_on").alias("received_on"),
            F.min("kind").alias("kind"),
            F.min("address").alias("address"),
        )
    )


CREDITED_SEND = ["send_id", "lead_key", "slug", "campaign_id", "message_type", "sent_on"]


def attribute(replies: DataFrame, fact_sends_df: DataFrame) -> DataFrame:
    """Replies with ``credit``: the latest touch-1 send to the address on or before them.

    Same day counts, there is no maximum age and bounced sends count; among sends
    of the same day the smallest ``send_id`` wins (it leads the struct).
    """
    first_touches = fact_sends_df.filter(F.col("touch_number") == 1)
    value = F.struct(*[F.col(c) for c in CREDITED_SEND])
    return asof_on_or_before(replies, first_touches, "address", "received_on", "sent_on", value, "min", "credit")


def fact_replies(staged_replies: DataFrame, fact_sends_df: DataFrame) -> DataFrame:
    """The replies fact: every inbound message with its credited send, kept when none."""
    return fact_replies_from_keyed(replies_by_key(staged_replies), fact_sends_df)


def fact_replies_from_keyed(replies: DataFrame, fact_sends_df: DataFrame) -> DataFrame:
    """The replies fact from one row per reply key (see ``replies_by_key``)."""
    credited = attribute(replies, fact_sends_df)
    c = F.col("credit")
    return credited.select(
        "reply_id",
        c["send_id"].alias("send_id"),
        c["lead_key"].alias("lead_key"),
        c["slug"].alias("slug"),
        c["campaign_id"].alias("campaign_id"),
        F.col("received_on").alias("date_day"),
        "received_on",
        "kind",
        (F.col("kind") == F.lit("reply")).alias("is_human_reply"),
        "address",
        c["message_type"].alias("message_type"),
        c["sent_on"].alias("sent_on"),
        F.datediff("received_on", c["sent_on"]).cast("long").alias("days_to_reply"),
    )


def unattributed_replies(fact_replies_df: DataFrame, fact_sends_df: DataFrame) -> DataFrame:
    """Inbound messages no first-touch send explains, with the reason."""
    mailed = fact_sends_df.select(F.col("address").alias("_mailed")).distinct()
    open_rows = fact_replies_df.filter(F.col("send_id").isNull())
    joined = open_rows.join(mailed, F.col("address") == F.col("_mailed"), "left")
    reason = (
        F.when(F.col("address").isNull(), F.lit("no_address"))
        .when(F.col("_mailed").isNull(), F.lit("never_mailed"))
        .otherwise(F.lit("before_first_touch"))
    )
    return joined.select("reply_id", "received_on", "kind", "address", reason.alias("reason"))


def first_touch_gaps(fact_replies_df: DataFrame, fact_sends_df: DataFrame) -> DataFrame:
    """Inbound messages no send explains whose address got its first touch-1 send later.

    Such a message usually means the inbox or send log carries a wrong date. Each row
    has the earliest touch-1 send to the address (the smallest ``send_id`` among sends
    of that day) and ``gap_days`` from the message to it. The sends are reduced to one
    row per address before the join, so the join side never grows past the addresses.
    """
    first = fact_sends_df.filter(F.col("touch_number") == 1).groupBy(F.col("address").alias("_address")).agg(
        F.min(F.struct("sent_on", "send_id")).alias("_first")
    )
    open_rows = fact_replies_df.filter(F.col("send_id").isNull() & F.col("address").isNotNull())
    joined = open_rows.join(first, F.col("address") == F.col("_address"), "inner")
    return joined.select(
        "reply_id",
        "received_on",
        "kind",
        "address",
        F.col("_first")["send_id"].alias("first_send_id"),
        F.col("_first")["sent_on"].alias("first_sent_on"),
        F.datediff(F.col("_first")["sent_on"], "received_on").cast("long").alias("gap_days"),
    )
