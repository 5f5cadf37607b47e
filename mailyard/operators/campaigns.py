"""Reports for running the campaigns: follow-ups due, pitches compared, the next status export, late-landing effects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyard.functions.columns import blank_to_null, count_where, half_up_ratio, normalised_address
from mailyard.operators.marts import calendar_weeks
from mailyard.operators.temporal import asof_on_or_before

STATUS_ORDER = ["unsent", "queued", "sent", "bounced"]


def follow_ups_due(fact_sends: DataFrame, fact_replies: DataFrame, message_types: DataFrame) -> DataFrame:
    """Sequences begun with an address that neither bounced nor answered, with the message type to send next.

    Touches skipped before the last one are not made up for, and machine responses
    don't stop a sequence.
    """
    stopped = fact_sends.filter("bounced").select("address").union(fact_replies.filter("is_human_reply").select("address")).distinct()
    begun = fact_sends.groupBy("address", "campaign_id").agg(
        F.min("slug").alias("slug"), F.max("touch_number").alias("last_touch"), F.max("sent_on").alias("last_sent_on")
    )
    steps = message_types.groupBy("campaign_id").agg(F.collect_list(F.struct("touch_number", "message_type")).alias("_steps"))
    later = F.array_min(F.filter("_steps", lambda s: s.touch_number > F.col("last_touch")))
    due = begun.join(stopped, "address", "left_anti").join(steps, "campaign_id").withColumn("next_message_type", later.message_type)
    return due.filter(F.col("next_message_type").isNotNull()).select(
        "address", "campaign_id", "slug", "last_touch", "last_sent_on", "next_message_type"
    )


def compare_campaigns(fact_sends: DataFrame, fact_replies: DataFrame, least_sends: int = 50, z: float = 1.96) -> DataFrame:
    """Reply rates of every two campaigns, with a confidence interval of their difference.

    A trial is a delivered first touch; it succeeds with any human reply credited to it.
    """
    answered = fact_replies.filter("is_human_reply and send_id is not null").select("send_id").distinct().withColumn("_answered", F.lit(True))
    counts = (
        fact_sends.filter("touch_number = 1")
        .join(answered, "send_id", "left")
        .groupBy("campaign_id")
        .agg(
            (F.count("*") >= least_sends).alias("enough"),
            count_where(F.col("delivered")).alias("trials"),
            count_where(F.col("delivered") & F.col("_answered").isNotNull()).alias("replied"),
        )
        .filter("trials > 0")
    )
    side = lambda s: counts.select(F.col("campaign_id").alias(f"campaign_{s}"), *(F.col(c).alias(f"{c}_{s}") for c in ("trials", "replied", "enough")))
    # One row per campaign, and campaigns come from a lookup kept by hand.
    pairs = side("a").join(F.broadcast(side("b")), F.col("campaign_a") < F.col("campaign_b"))
    rate = lambda s: F.col(f"replied_{s}") / F.col(f"trials_{s}")
    variance = lambda s: rate(s) * (1 - rate(s)) / F.col(f"trials_{s}")
    difference, margin = rate("a") - rate("b"), z * F.sqrt(variance("a") + variance("b"))
    return pairs.select(
        "campaign_a", "campaign_b", "trials_a", "trials_b", "replied_a", "replied_b",
        difference.alias("difference"), (difference - margin).alias("low"), (difference + margin).alias("high"),
        (F.col("enough_a") & F.col("enough_b")).alias("enough_sends"),
    )


def weekly_funnel_revisions(
    fact_sends: DataFrame, fact_replies: DataFrame, landed_sends: DataFrame, landed_replies: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Each week's sends and human replies as known at the end of every date on which some of them landed.

    The landed tables are staged log lines with ``landed_at``; a repeated line counts
    from its first landing.
    """

    def landed(fact: DataFrame, lines: DataFrame, key: str, sends: int) -> DataFrame:
        first = lines.filter(F.col(key).isNotNull()).groupBy(key).agg(F.to_date(F.min("landed_at")).alias("landed_on"))
        return fact.join(calendar_weeks(calendar), "date_day").join(first, key).select(
            "week_start", "landed_on", F.lit(sends).alias("sends"), F.lit(1 - sends).alias("replies")
        )

    events = landed(fact_sends, landed_sends, "send_id", 1).union(landed(fact_replies.filter("is_human_reply"), landed_replies, "reply_id", 0))
    daily = events.groupBy("week_start", "landed_on").agg(F.sum("sends").alias("sends"), F.sum("replies").alias("replies"))
    so_far = Window.partitionBy("week_start").orderBy("landed_on")
    return daily.select(
        "week_start", "landed_on", F.sum("sends").over(so_far).alias("emails_sent"), F.sum("replies").over(so_far).alias("human_replies")
    )


def funnel_gain(before: DataFrame, after: DataFrame) -> DataFrame:
    """Inbound counts per week of two versions of the weekly funnel; weeks missing before count as 0."""
    counts = ("human_replies", "machine_responses")
    old = before.select("week_start", *(F.col(c).alias(f"{c}_before") for c in counts))
    joined = after.join(old, "week_start", "left")
    return joined.select(
        "week_start", *(x for c in counts for x in (F.coalesce(f"{c}_before", F.lit(0)).alias(f"{c}_before"), F.col(c).alias(f"{c}_after")))
    )


def next_mailbox_status(staged_leads: DataFrame, staged_status: DataFrame, staged_sends: DataFrame) -> DataFrame:
    """Every contact address worth mailing, with its status brought forward from the send log, never back.

    Worth mailing are tier A listings with a HIGH-confidence address.
    """
    order = F.array(*map(F.lit, STATUS_ORDER))
    step = lambda c: F.nullif(F.array_position(order, c), F.lit(0))
    worth = staged_leads.filter("tier = 'A' and email_confidence = 'HIGH' and contact_email is not null")
    worth = worth.groupBy("contact_email").agg(F.min("slug").alias("slug")).withColumn("_address", normalised_address("contact_email"))
    known = staged_status.groupBy(normalised_address("contact_email").alias("_address")).agg(F.max(step(F.lower("status"))).alias("_known"))
    logged = staged_sends.groupBy(normalised_address("address").alias("_address")).agg(F.max(F.when(F.col("bounced"), 4).otherwise(3)).alias("_logged"))
    name = lambda k: F.when(k.isNotNull(), F.get(order, (k - 1).cast("int")))
    return worth.join(known, "_address", "left").join(logged, "_address", "left").select(
        "contact_email", "slug", name(F.col("_known")).alias("previous_status"), name(F.greatest("_known", "_logged", F.lit(1))).alias("status")
    )


def follow_up_payoff(fact_sends: DataFrame, fact_replies: DataFrame) -> DataFrame:
    """Human replies per campaign and touch, credited to the last delivered email before them.

    The reply-rate mart credits first touches only. Here a reply counts for the latest
    delivered send to its address on or before its day, whatever the campaign; of several
    on that day, the one with the smallest ``send_id``. Replies without one count nowhere.
    """
    sent = F.struct("send_id", "campaign_id", "touch_number")
    human = fact_replies.filter("is_human_reply").select("address", "received_on")
    prompted = asof_on_or_before(human, fact_sends.filter("delivered"), "address", "received_on", "sent_on", sent).filter("match is not null")
    # Replies are counted per send first, so a busy touch is spread over its sends.
    replies = (
        prompted.groupBy("match").count()
        .groupBy(F.col("match.campaign_id").alias("_campaign"), F.col("match.touch_number").alias("_touch"))
        .agg(F.sum("count").alias("_replies"), F.count("*").alias("_answered"))
    )
    touches = fact_sends.groupBy("campaign_id", "touch_number").agg(count_where(F.col("delivered")).alias("delivered"))
    same = F.col("campaign_id").eqNullSafe(F.col("_campaign")) & F.col("touch_number").eqNullSafe(F.col("_touch"))
    counted = touches.join(replies, same, "left").withColumn("answered", F.coalesce("_answered", F.lit(0)))
    return counted.select(
        "campaign_id", "touch_number", "delivered", F.coalesce("_replies", F.lit(0)).alias("human_replies"), "answered",
        half_up_ratio("answered", "delivered").alias("answer_rate"),
    )


def reply_waiting_curve(fact_sends: DataFrame, fact_replies: DataFrame, as_of: dt.date) -> DataFrame:
    """Per campaign, the share of delivered first touches answered within so many days.

    A Kaplan-Meier estimate: a send without an answer counts as waiting only up to its age
    on ``as_of``, so recent sends don't lower the share. Days without an answer give no row.
    """
    sends = fact_sends.filter("delivered and touch_number = 1").filter(F.col("sent_on") <= F.lit(as_of))
    answers = fact_replies.filter("is_human_reply and send_id is not null").filter(F.col("received_on") <= F.lit(as_of))
    waits = sends.join(answers.groupBy("send_id").agg(F.min("days_to_reply").alias("_wait")), "send_id", "left")
    days = F.coalesce("_wait", F.date_diff(F.lit(as_of), "sent_on")).cast("long")
    # From here on there is one row per campaign and day.
    ended = waits.groupBy("campaign_id", days.alias("days")).agg(F.count("*").alias("_ended"), F.count("_wait").alias("answered"))
    longest_first = Window.partitionBy("campaign_id").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("campaign_id").orderBy("days")
    return (
        ended.withColumn("waiting", F.sum("_ended").over(longest_first))
        .filter("answered > 0")
        .withColumn("share_answered", 1 - F.product(1 - F.col("answered") / F.col("waiting")).over(shortest_first))
        .select("campaign_id", "days", "waiting", "answered", "share_answered")
    )


def outreach_by_publisher(dim_lead: DataFrame, fact_sends: DataFrame, fact_replies: DataFrame) -> DataFrame:
    """Listings, mailboxes, first touches and human replies of each app publisher.

    A listing belongs to the developer of its latest version, compared without case or
    surrounding white space; listings without one form the null publisher. Listings that
    have left the file still count for what was sent to them.
    """
    name = blank_to_null(F.lower(F.regexp_replace("_developer", r"(?U)^\s+|\s+$", "")))
    leads = dim_lead.groupBy("slug").agg(
        F.max_by("developer", "valid_from").alias("_developer"),
        F.max("is_current").alias("_current"),
        F.max(F.when(F.col("is_current"), F.col("contact_email"))).alias("_contact"),
    )
    sends = fact_sends.groupBy("slug", "address").agg(count_where(F.col("touch_number") == 1).alias("_touches"), F.max("sent_on").alias("_sent_on"))
    replies = fact_replies.filter("is_human_reply and slug is not null").groupBy("slug").agg(F.count("*").alias("_replies"))
    publishers = leads.select("slug", name.alias("publisher"))
    parts = [
        leads.select(name.alias("publisher"), F.col("_current").cast("long").alias("_listing"), "_contact"),
        sends.join(publishers, "slug", "left").select("publisher", "address", "_touches", "_sent_on"),
        replies.join(publishers, "slug", "left").select("publisher", "_replies"),
    ]
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return (
        parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
        .groupBy("publisher")
        .agg(
            total("_listing").alias("listings"), F.count_distinct("_contact").alias("addresses"), F.count_distinct("address").alias("addresses_mailed"),
            total("_touches").alias("first_touches"), total("_replies").alias("human_replies"), F.max("_sent_on").alias("last_sent_on"),
        )
    )
