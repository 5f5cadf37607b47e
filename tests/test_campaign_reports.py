"""Campaign reports on a few hand-built facts. All addresses are made up for the test."""

import datetime as dt

import pytest

from mailyard.operators import campaigns

D = dt.date


@pytest.fixture(scope="module")
def facts(spark):
    sends = [
        ("s1", "a@x.example", "one", "app-a", 1, D(2026, 9, 1), False, True),
        ("s2", "b@x.example", "one", "app-b", 1, D(2026, 9, 1), True, False),
        ("s3", "c@x.example", "one", "app-c", 1, D(2026, 9, 2), False, True),
        ("s4", "d@x.example", "two", "app-d", 1, D(2026, 9, 2), False, True),
        ("s5", "a@x.example", "two", "app-a", 2, D(2026, 9, 9), False, True),
    ]
    replies = [("r1", "s3", "c@x.example", True), ("r2", "s3", "c@x.example", True), ("r3", "s1", "a@x.example", False), ("r4", None, "z@x.example", True)]
    return (
        spark.createDataFrame(sends, "send_id string, address string, campaign_id string, slug string, touch_number int, sent_on date, bounced boolean, delivered boolean"),
        spark.createDataFrame(replies, "reply_id string, send_id string, address string, is_human_reply boolean"),
    )


def test_follow_ups_skip_answered_bounced_and_finished_sequences(spark, facts):
    steps = [("one-1", "one", 1), ("one-2b", "one", 2), ("one-2", "one", 2), ("two-1", "two", 1), ("two-2", "two", 2)]
    due = campaigns.follow_ups_due(*facts, spark.createDataFrame(steps, "message_type string, campaign_id string, touch_number int"))
    assert sorted(tuple(r) for r in due.collect()) == [
        ("a@x.example", "one", "app-a", 1, D(2026, 9, 1), "one-2"),
        ("d@x.example", "two", "app-d", 1, D(2026, 9, 2), "two-2"),
    ]


def test_campaigns_are_compared_once_and_replies_count_once(facts):
    (row,) = campaigns.compare_campaigns(*facts, least_sends=2).collect()
    assert tuple(row)[:7] == ("one", "two", 2, 1, 1, 0, 0.5)
    assert row.low == pytest.approx(0.5 - 1.96 * 0.125**0.5) and row.high == pytest.approx(0.5 + 1.96 * 0.125**0.5)
    assert not row.enough_sends


def test_mailbox_status_never_moves_back(spark):
    leads = spark.createDataFrame([(f"app-{k}", "A", "HIGH", f"{k}@x.example") for k in "abcd"] + [("app-e", "B", "HIGH", "e@x.example")], "slug string, tier string, email_confidence string, contact_email string")
    known = spark.createDataFrame([("a@x.example", "Bounced"), ("b@x.example", "queued"), ("c@x.example", "odd")], "contact_email string, status string")
    sends = spark.createDataFrame([("a@x.example", False), ("c@x.example", True)], "address string, bounced boolean")
    got = campaigns.next_mailbox_status(leads, known, sends).select("slug", "previous_status", "status").collect()
    assert sorted(map(tuple, got)) == [("app-a", "bounced", "bounced"), ("app-b", "queued", "queued"), ("app-c", None, "bounced"), ("app-d", None, "unsent")]


SENDS = "send_id string, address string, campaign_id string, slug string, touch_number int, sent_on date, delivered boolean"
REPLIES = "send_id string, address string, slug string, received_on date, days_to_reply int, is_human_reply boolean"


def test_replies_count_for_the_last_email_before_them(spark):
    sends = spark.createDataFrame(
        [
            ("s1", "a@x.example", "one", "a", 1, D(2026, 9, 1), True), ("s2", "a@x.example", "one", "a", 2, D(2026, 9, 8), True),
            ("s3", "a@x.example", "one", "a", 3, D(2026, 9, 9), False), ("s5", "b@x.example", "two", "b", 1, D(2026, 9, 1), True),
            ("s4", "b@x.example", "one", "b", 1, D(2026, 9, 1), True), ("s6", "c@x.example", None, "c", 1, D(2026, 9, 1), True),
        ],
        SENDS,
    )
    replies = spark.createDataFrame(
        [
            ("s1", "a@x.example", "a", D(2026, 9, 7), 6, True), ("s1", "a@x.example", "a", D(2026, 9, 10), 9, True), ("s1", "a@x.example", "a", D(2026, 9, 11), 10, True),
            ("s5", "b@x.example", "b", D(2026, 9, 1), 0, True), ("s5", "b@x.example", "b", D(2026, 9, 2), 1, False), (None, "b@x.example", None, D(2026, 8, 1), None, True),
            ("s6", "c@x.example", "c", D(2026, 9, 3), 2, True),
        ],
        REPLIES,
    )
    got = {(r[0], r[1]): tuple(r)[2:] for r in campaigns.follow_up_payoff(sends, replies).collect()}
    assert {k: v[:3] for k, v in got.items()} == {("one", 1): (2, 2, 2), ("one", 2): (1, 2, 1), ("one", 3): (0, 0, 0), ("two", 1): (1, 0, 0), (None, 1): (1, 1, 1)}
    assert {k: v[3] if v[3] is None else float(v[3]) for k, v in got.items()} == {("one", 1): 1, ("one", 2): 1, ("one", 3): None, ("two", 1): 0, (None, 1): 1}


def test_waiting_curve_leaves_out_sends_too_young_to_tell(spark):
    sends = spark.createDataFrame([(f"s{k}", f"{k}@x.example", "one", "a", 1, D(2026, 9, day), True) for k, day in enumerate([1, 1, 1, 8, 9])], SENDS)
    replies = spark.createDataFrame(
        [("s0", "", "", D(2026, 9, 3), 2, True), ("s0", "", "", D(2026, 9, 5), 4, True), ("s1", "", "", D(2026, 9, 6), 5, True), ("s2", "", "", D(2026, 9, 20), 19, True)], REPLIES
    )
    curve = lambda day: [tuple(r) for r in campaigns.reply_waiting_curve(sends, replies, day).orderBy("days").collect()]
    assert curve(D(2026, 9, 10)) == [("one", 2, 4, 1, pytest.approx(1 / 4)), ("one", 5, 2, 1, pytest.approx(1 - 3 / 4 / 2))]
    assert curve(D(2026, 9, 20))[-1] == ("one", 19, 1, 1, 1.0)


def test_publishers_are_counted_over_all_their_listings(spark):
    leads = spark.createDataFrame(
        [
            ("a", "Old Name", "a@x.example", 1, False), ("a", " Maker\u00a0", "a@x.example", 2, True), ("b", "MAKER", "a@x.example", 1, True),
            ("c", "maker", "c@x.example", 1, False), ("d", " ", None, 1, True),
        ],
        "slug string, developer string, contact_email string, valid_from int, is_current boolean",
    )
    sends = spark.createDataFrame(
        [(f"s{k}", f"{s}@x.example", "one", s, touch, D(2026, 9, k + 1), False) for k, (s, touch) in enumerate([("a", 1), ("a", 2), ("c", 1)])], SENDS
    )
    replies = spark.createDataFrame([("s0", "", "a", D(2026, 9, 3), 2, True), ("s0", "", "a", D(2026, 9, 3), 2, False)], REPLIES)
    assert {tuple(r) for r in campaigns.outreach_by_publisher(leads, sends, replies).collect()} == {
        ("maker", 2, 1, 2, 2, 1, D(2026, 9, 3)), (None, 1, 0, 0, 0, 0, None),
    }
