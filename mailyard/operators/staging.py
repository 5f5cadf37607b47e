"""Staging: typing and cleaning raw rows into the warehouse's staged relations.

Staging never merges duplicate events; repeated rows stay repeated so the key
checks can report them. Log lines whose date token is not a real date are kept
out of the staged rows and returned by the ``rejected_*`` functions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.functions.columns import (
    blank_to_null,
    iso_date_or_null,
    long_month_date_or_null,
    normalised_address,
    pipe_key,
    plain_double_or_null,
    plain_int_or_null,
    strict_int,
    token,
    yes_no_boolean,
)

STAGED_LEAD_COLUMNS = [
    "slug",
    "name",
    "developer",
    "listing_url",
    "website",
    "rating",
    "review_count",
    "price",
    "launched_on",
    "customer_data_declared",
    "store_data_declared",
    "declares_protected_customer_data",
    "categories",
    "category_count",
    "has_ai_signal",
    "prequalify_tier",
    "tier",
    "contact_email",
    "email_confidence",
    "email_source",
    "verify_result",
    "verify_quality",
    "verified_on",
]


def staged_lead_columns(keep: list[str] | None = None) -> list:
    """The typed lead columns computed from a raw listing row."""
    categories = F.col("categories")
    cols = [
        F.col("slug"),
        F.col("name"),
        F.col("developer"),
        F.col("url").alias("listing_url"),
        F.col("website"),
        plain_double_or_null("rating").alias("rating"),
        plain_int_or_null("reviews").alias("review_count"),
        F.col("price"),
        long_month_date_or_null("launched").alias("launched_on"),
        F.col("cust_data").alias("customer_data_declared"),
        F.col("store_data").alias("store_data_declared"),
        yes_no_boolean("pcd").alias("declares_protected_customer_data"),
        categories,
        F.when(categories.isNotNull(), F.size(categories)).cast("int").alias("category_count"),
        (F.col("ai") == F.lit("yes")).alias("has_ai_signal"),
        F.col("pre").alias("prequalify_tier"),
        F.col("tier"),
        normalised_address("contact_email").alias("contact_email"),
        blank_to_null(F.split_part(F.col("email_confidence"), F.lit(" "), F.lit(1))).alias("email_confidence"),
        blank_to_null("email_source").alias("email_source"),
        F.col("verify_result"),
        F.col("verify_quality"),
        iso_date_or_null("verify_date").alias("verified_on"),
    ]
    return [F.col(k) for k in (keep or [])] + cols


def stage_leads(listing_copy: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One staged lead per raw listing row (repeats kept), with lenient casts.

    ``keep`` names raw columns to carry in front, such as ``landed_at``.
    """
    return listing_copy.select(*staged_lead_columns(keep))


STAGED_STATUS_COLUMNS = ["contact_email", "priority", "status", "slug", "app_name", "email_source"]


def stage_lead_status(status_copy: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One staged status row per raw row, keyed by the trimmed, lower-cased address.

    A priority that is not integer text fails the job rather than turning to null.
    """
    return status_copy.select(
        *[F.col(k) for k in (keep or [])],
        F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")).alias("contact_email"),
        strict_int("priority", "mailbox status priority").alias("priority"),
        F.col("status"),
        F.col("slug"),
        F.col("app").alias("app_name"),
        F.col("source").alias("email_source"),
    )


def _log_tokens(lines: DataFrame) -> DataFrame:
    """Data lines of a log with their tokens.

    A line is data unless it begins with ``#`` (checked before trimming, so an
    indented comment is data) or is empty once spaces are trimmed. Tokens come
    from the trimmed line split on single spaces; doubled spaces give empty tokens.
    """
    line = F.col("line")
    data = lines.filter(~line.startswith("#") & (F.trim(line) != F.lit("")))
    tokens = F.split(F.trim(line), " ", -1)
    return data.select("*", tokens.alias("_tokens")).select(
        "*",
        token(F.col("_tokens"), 1).alias("_t1"),
        token(F.col("_tokens"), 2).alias("_t2"),
        token(F.col("_tokens"), 3).alias("_t3"),
        token(F.col("_tokens"), 4).alias("_t4"),
    ).withColumn("_day", iso_date_or_null("_t1"))


STAGED_SEND_COLUMNS = ["send_id", "sent_on", "message_type", "address", "bounced", "message_id"]


def stage_sends(send_lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One staged send per data line of the send log (repeats kept).

    The last token is either the bounce marker or a Message-ID in angle brackets.
    """
    t = _log_tokens(send_lines).filter(F.col("_day").isNotNull())
    t4 = F.col("_t4")
    return t.select(
        *[F.col(k) for k in (keep or [])],
        pipe_key("_t1", "_t2", F.lower(F.col("_t3"))).alias("send_id"),
        F.col("_day").alias("sent_on"),
        F.col("_t2").alias("message_type"),
        F.lower(F.col("_t3")).alias("address"),
        F.coalesce(t4 == F.lit("bounced"), F.lit(False)).alias("bounced"),
        F.when(t4.startswith("<"), t4).alias("message_id"),
    )


STAGED_REPLY_COLUMNS = ["reply_id", "received_on", "kind", "address"]


def stage_replies(reply_lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One staged inbound message per data line of the inbox log (repeats kept)."""
    t = _log_tokens(reply_lines).filter(F.col("_day").isNotNull())
    return t.select(
        *[F.col(k) for k in (keep or [])],
        pipe_key("_t1", "_t2", F.lower(F.col("_t3"))).alias("reply_id"),
        F.col("_day").alias("received_on"),
        F.col("_t2").alias("kind"),
        F.lower(F.col("_t3")).alias("address"),
    )


def rejected_lines(lines: DataFrame, log: str) -> DataFrame:
    """Data lines whose date token is not a valid date: the quarantine of a log."""
    return (
        _log_tokens(lines)
        .filter(F.col("_day").isNull())
        .select(F.lit(log).alias("log"), "line", "landed_at")
    )


def malformed_lines(lines: DataFrame, log: str) -> DataFrame:
    """Data lines that cannot become a complete event, with the first reason found.

    Reasons, in order: ``bad_date`` (missing or invalid date token),
    ``too_few_tokens`` (under three), ``empty_token`` (a doubled space).
    """
    t = _log_tokens(lines)
    reason = (
        F.when(F.col("_day").isNull(), F.lit("bad_date"))
        .when(F.size("_tokens") < 3, F.lit("too_few_tokens"))
        .when(F.exists("_tokens", lambda x: x == F.lit("")), F.lit("empty_token"))
    )
    return (
        t.select(F.lit(log).alias("log"), "line", "landed_at", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def load_seeds(campaigns: DataFrame, message_types: DataFrame) -> DataFrame:
    """Message types with their campaign's name, touches and start date (null if retired)."""
    camp = campaigns.select("campaign_id", "campaign_name", "touches", "first_sent_on")
    return message_types.join(F.broadcast(camp), "campaign_id", "left").select(
        "message_type", "campaign_id", "touch_number", "campaign_name", "touches", "first_sent_on"
    )


def dim_campaign(campaigns: DataFrame) -> DataFrame:
    """The campaign dimension: the campaign lookup, one row per outreach sequence."""
    return campaigns.select(
        "campaign_id", "campaign_name", "variant", "call_to_action", "touches", "first_sent_on", "description"
    )
