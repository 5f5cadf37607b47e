"""Calendar, weekly funnel, reply rates and the smaller reports built on the facts.

Every mart aggregates first and joins afterwards: the facts are reduced to one row
per week, message type or campaign with map-side combine, and only those small
aggregates meet the calendar. That keeps each join free of fan-out and free of
skew, whatever one address or lead holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions.columns import count_where, half_up_ratio, iso_week_label, week_start

CALENDAR_START = dt.date(2026, 6, 1)
CALENDAR_END = dt.date(2027, 12, 31)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day with its ISO week, month, day name and weekend flag."""
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_day")
    )
    d = F.col("date_day")
    return days.select(
        d,
        week_start(d).alias("week_start"),
        F.extract(F.lit("YEAROFWEEK"), d).cast("long").alias("iso_year"),
        F.weekofyear(d).cast("long").alias("iso_week"),
        iso_week_label(d).alias("iso_week_label"),
        F.trunc(d, "month").alias("month_start"),
        F.year(d).cast("long").alias("year"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def calendar_weeks(calendar: DataFrame) -> DataFrame:
    """Day-to-week lookup; the calendar is bounded by its parameters, so it is broadcast."""
    return F.broadcast(calendar.select("date_day", "week_start"))


def week_spine(fact_sends: DataFrame, fact_replies: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weeks of calendar days from the first send to the latest send or inbound message."""
    sends = fact_sends.agg(F.min("sent_on").alias("lo"), F.max("sent_on").alias("hi_send"))
    replies = fact_replies.agg(F.max("received_on").alias("hi_reply"))
    bounds = sends.crossJoin(replies).select(
        "lo", F.greatest("hi_send", F.coalesce("hi_reply", F.lit(dt.date(1970, 1, 1)))).alias("hi")
    )
    days = calendar.select("date_day", "week_start").join(
        F.broadcast(bounds), F.col("date_day").between(F.col("lo"), F.col("hi")), "inner"
    )
    return days.select("week_start").distinct()


def first_contacts_by_week(fact_sends: DataFrame, calendar: DataFrame) -> DataFrame:
    """Leads counted once, in the week of their earliest send of any touch."""
    first = fact_sends.groupBy("slug").agg(F.min("sent_on").alias("date_day"))
    return (
        first.join(calendar_weeks(calendar), "date_day", "inner")
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("leads_first_contacted"))
    )


def weekly_funnel(fact_sends: DataFrame, fact_replies: DataFrame, calendar: DataFrame) -> DataFrame:
    """Seven weekly counts over the week spine; silent weeks show zeros.

    Replies count in the week received. Events dated outside the calendar fall out
    here, which the funnel-sum check reports.
    """
    weeks = calendar_weeks(calendar)
    sends = (
        fact_sends.join(weeks, "date_day", "inner")
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("emails_sent"),
            count_where(F.col("touch_number") == 1).alias("first_touches"),
            count_where(F.col("bounced")).alias("bounced"),
            count_where(F.col("delivered")).alias("delivered"),
        )
    )
    replies = (
        fact_replies.join(weeks, "date_day", "inner")
        .groupBy("week_start")
        .agg(
            count_where(F.col("is_human_reply")).alias("human_replies"),
            count_where(~F.col("is_human_reply")).alias("machine_responses"),
        )
    )
    contacts = first_contacts_by_week(fact_sends, calendar)
    spine = week_spine(fact_sends, fact_replies, calendar)
    joined = spine.join(sends, "week_start", "left").join(contacts, "week_start", "left").join(replies, "week_start", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "week_start",
        iso_week_label("week_start").alias("iso_week_label"),
        *[
            F.coalesce(F.col(c), zero).alias(c)
            for c in [
                "leads_first_contacted",
                "emails_sent",
                "first_touches",
                "bounced",
                "delivered",
                "human_replies",
                "machine_responses",
            ]
        ],
    )


def reply_rate_by_message_type(fact_sends: DataFrame, fact_replies: DataFrame) -> DataFrame:
    """Sends, bounces, deliveries and human replies per message type, with the rate.

    The rate is human replies over deliveries, half-up to 4 places, null with no
    deliveries. It counts messages, not people, so it can exceed 1.
    """
    sends = fact_sends.groupBy("message_type", "campaign_id", "touch_number").agg(
        F.count(F.lit(1)).alias("sends"),
        count_where(F.col("bounced")).alias("bounced"),
        count_where(F.col("delivered")).alias("delivered"),
        F.min("sent_on").alias("first_sent_on"),
        F.max("sent_on").alias("last_sent_on"),
    )
    replies = (
        fact_replies.filter(F.col("is_human_reply") & F.col("message_type").isNotNull())
        .groupBy("message_type")
        .agg(F.count(F.lit(1)).alias("human_replies"))
    )
    joined = sends.join(replies, "message_type", "left").withColumn(
        "human_replies", F.coalesce("human_replies", F.lit(0).cast("long"))
    )
    return joined.select(
        "message_type",
        "campaign_id",
        "touch_number",
        "sends",
        "bounced",
        "delivered",
        "human_replies",
        half_up_ratio("human_replies", "delivered").alias("reply_rate"),
        "first_sent_on",
        "last_sent_on",
    )


def reply_rate_by_campaign(fact_sends: DataFrame, fact_replies: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Reply rate per outreach sequence, named from the campaign dimension."""
    sends = fact_sends.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("sends"), count_where(F.col("delivered")).alias("delivered")
    )
    replies = (
        fact_replies.filter(F.col("is_human_reply") & F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("human_replies"))
    )
    names = dim_campaign.select("campaign_id", "campaign_name")
    joined = sends.join(replies, "campaign_id", "left").join(names, "campaign_id", "left")
    human = F.coalesce(F.col("human_replies"), F.lit(0).cast("long"))
    return joined.select(
        "campaign_id",
        "campaign_name",
        "sends",
        "delivered",
        human.alias("human_replies"),
        half_up_ratio(human, "delivered").alias("reply_rate"),
    )


def bounce_rate_by_domain(fact_sends: DataFrame) -> DataFrame:
    """Bounces of first-touch sends per mail domain and campaign; addresses without ``@`` have a null domain."""
    domain = F.when(F.col("address").contains("@"), F.substring_index("address", "@", -1))
    counted = fact_sends.filter(F.col("touch_number") == 1).groupBy(domain.alias("domain"), "campaign_id")
    return counted.agg(
        F.count(F.lit(1)).alias("sends"), count_where(F.col("bounced")).alias("bounced"), count_where(F.col("delivered")).alias("delivered")
    ).withColumn("bounce_rate", half_up_ratio("bounced", "sends"))


def reply_latency_by_message_type(fact_replies: DataFrame) -> DataFrame:
    """How long human replies take, per message type of the credited send."""
    credited = fact_replies.filter(F.col("is_human_reply") & F.col("send_id").isNotNull())
    return credited.groupBy("message_type").agg(
        F.count(F.lit(1)).alias("replies"),
        F.avg("days_to_reply").alias("avg_days_to_reply"),
        F.max("days_to_reply").alias("max_days_to_reply"),
        count_where(F.col("days_to_reply") == 0).alias("same_day_replies"),
    )


def send_batches(fact_sends: DataFrame) -> DataFrame:
    """One row per send date and message type: the batch dimension of the sends fact."""
    return fact_sends.groupBy("sent_on", "message_type").agg(
        F.min("campaign_id").alias("campaign_id"),
        F.min("touch_number").alias("touch_number"),
        F.count(F.lit(1)).alias("sends"),
        count_where(F.col("bounced")).alias("bounced"),
        F.countDistinct("address").alias("distinct_addresses"),
    )


def first_touch_per_lead(fact_sends: DataFrame) -> DataFrame:
    """Each lead's first touch-1 send: earliest date, then campaign, then send key.

    A min over a struct ordered by those keys, so it aggregates map-side instead of
    ranking all sends of a lead in one window partition.
    """
    first = (
        fact_sends.filter(F.col("touch_number") == 1)
        .groupBy("slug")
        .agg(F.min(F.struct("sent_on", "campaign_id", "send_id", "lead_key", "address")).alias("_f"))
    )
    return first.select(
        "slug",
        F.col("_f.send_id").alias("send_id"),
        F.col("_f.lead_key").alias("lead_key"),
        F.col("_f.campaign_id").alias("campaign_id"),
        F.col("_f.address").alias("address"),
        F.col("_f.sent_on").alias("sent_on"),
    )


def replied_slugs(fact_replies: DataFrame) -> DataFrame:
    return fact_replies.filter(F.col("is_human_reply") & F.col("slug").isNotNull()).select(
        F.col("slug").alias("_replied_slug")
    ).distinct()


def label_replied(first_touch: DataFrame, fact_replies: DataFrame) -> DataFrame:
    """Whether each first-touched lead ever sent a human reply (never null)."""
    joined = first_touch.join(replied_slugs(fact_replies), F.col("slug") == F.col("_replied_slug"), "left")
    return joined.select("slug", F.col("_replied_slug").isNotNull().alias("replied"))


ML_TRAINING_COLUMNS = [
    "slug",
    "sent_on",
    "campaign_id",
    "tier",
    "declares_protected_customer_data",
    "has_ai_signal",
    "email_confidence",
    "verify_result",
    "rating",
    "review_count",
    "launched_year",
    "category_count",
    "mailbox_role",
    "replied",
]


def lead_features(dim_lead: DataFrame) -> DataFrame:
    """The attributes of each lead version that the reply model reads."""
    return dim_lead.select("lead_key", *ML_TRAINING_COLUMNS[3:10], F.year("launched_on").alias("launched_year"), "category_count")


def mailbox_role(address: str) -> Column:
    """The part of an address before its ``@``."""
    return F.split_part(F.col(address), F.lit("@"), F.lit(1)).alias("mailbox_role")


def ml_training_set(first_touch: DataFrame, dim_lead: DataFrame, fact_replies: DataFrame) -> DataFrame:
    """One row per first-touched lead: attributes of the version its send used, and the label."""
    joined = first_touch.join(lead_features(dim_lead), "lead_key", "inner").join(
        replied_slugs(fact_replies), F.col("slug") == F.col("_replied_slug"), "left"
    )
    return joined.select(
        *ML_TRAINING_COLUMNS[:12],
        mailbox_role("address"),
        F.col("_replied_slug").isNotNull().alias("replied"),
    )


def uncontacted_leads(dim_lead: DataFrame, staged_sends: DataFrame, fact_sends: DataFrame) -> DataFrame:
    """Current leads never mailed, with the model's features of a lead (all but the campaign).

    Left out are leads without an address, those whose address stands in the send log and
    those that a send was credited to.
    """
    current = dim_lead.filter(F.col("is_current") & F.col("contact_email").isNotNull()).select("slug", "lead_key", "contact_email")
    mailed = staged_sends.select(F.col("address").alias("contact_email")).distinct()
    fresh = current.join(mailed, "contact_email", "left_anti").join(fact_sends.select("slug").distinct(), "slug", "left_anti")
    return fresh.join(lead_features(dim_lead), "lead_key").select("slug", "contact_email", *ML_TRAINING_COLUMNS[3:12], mailbox_role("contact_email"))


def funnel_stages(
    staged_leads: DataFrame,
    staged_status: DataFrame,
    weekly: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Seven funnel totals, from listings to human replies, as (stage_order, stage, n)."""
    zero = F.lit(0).cast("long")
    listings = staged_leads.agg(F.countDistinct("slug").alias("listings"))
    addresses = staged_status.agg(F.countDistinct("contact_email").alias("addresses"))
    w = weekly.agg(
        F.coalesce(F.sum("leads_first_contacted"), zero).alias("leads_contacted"),
        F.coalesce(F.sum("machine_responses"), zero).alias("machine"),
    )
    r = rates.agg(
        F.coalesce(F.sum("sends"), zero).alias("emails_sent"),
        F.coalesce(F.sum("delivered"), zero).alias("delivered"),
        F.coalesce(F.sum("human_replies"), zero).alias("human_replies"),
    )
    one = listings.crossJoin(addresses).crossJoin(w).crossJoin(r)
    stages = F.array(
        *[
            F.struct(F.lit(i + 1).alias("stage_order"), F.lit(name).alias("stage"), expr.cast("long").alias("n"))
            for i, (name, expr) in enumerate(
                [
                    ("listings", F.col("listings")),
                    ("addresses", F.col("addresses")),
                    ("leads_contacted", F.col("leads_contacted")),
                    ("emails_sent", F.col("emails_sent")),
                    ("delivered", F.col("delivered")),
                    ("inbound", F.col("human_replies") + F.col("machine")),
                    ("human_replies", F.col("human_replies")),
                ]
            )
        ]
    )
    return one.select(F.inline(stages))


def approx_mailed_addresses_by_week(fact_sends: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Sends and an estimate of distinct addresses mailed per ISO week.

    A HyperLogLog sketch per week keeps the cost flat however many sends a week
    holds; small counts are held exactly by the sketch's sparse modes.
    """
    return (
        fact_sends.groupBy(week_start("sent_on").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("sends"), F.hll_sketch_agg("address", lg_config_k).alias("_sketch"))
        .select("week_start", "sends", F.hll_sketch_estimate("_sketch").alias("addresses"))
    )


def approx_days_to_reply_quantiles(fact_replies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to a human reply, per message type."""
    rows = fact_replies.filter(F.col("is_human_reply") & F.col("days_to_reply").isNotNull())
    q = F.percentile_approx("days_to_reply", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("message_type")
        .agg(F.count(F.lit(1)).alias("replies"), q.alias("_q"))
        .select(
            "message_type",
            "replies",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
        )
    )


def reply_rate_by_send_week(fact_sends: DataFrame, fact_replies: DataFrame) -> DataFrame:
    """Human replies per cohort of first-touch sends, by the ISO week the send went out.

    The weekly funnel counts replies in the week they arrive; this counts them
    against the week of the send they are credited to, so a cohort's rate keeps
    growing as late replies come in. Both sides are aggregated to one row per
    week before they meet.
    """
    first = fact_sends.filter(F.col("touch_number") == 1)
    sends = first.groupBy(week_start("sent_on").alias("send_week")).agg(
        F.count(F.lit(1)).alias("first_touches"), count_where(F.col("delivered")).alias("delivered")
    )
    replies = (
        fact_replies.filter(F.col("is_human_reply") & F.col("sent_on").isNotNull())
        .groupBy(week_start("sent_on").alias("send_week"))
        .agg(F.count(F.lit(1)).alias("human_replies"), F.avg("days_to_reply").alias("avg_days_to_reply"))
    )
    joined = sends.join(replies, "send_week", "left")
    human = F.coalesce(F.col("human_replies"), F.lit(0).cast("long"))
    return joined.select(
        "send_week",
        iso_week_label("send_week").alias("iso_week_label"),
        "first_touches",
        "delivered",
        human.alias("human_replies"),
        half_up_ratio(human, "delivered").alias("reply_rate"),
        "avg_days_to_reply",
    )
