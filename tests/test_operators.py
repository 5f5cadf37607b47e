"""Operator tests on small rows built here, odd cases included."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailyard.operators import facts, history, incremental, quality, staging, temporal
from mailyard.operators.key_filter import likely_matches
from mailyard.plans.warehouse import advance_history, replay_copies, snapshot_sources
from mailyard.session import fresh_folder
from mailyard.sources import copies

D = dt.date
T = dt.datetime


def lines(spark, rows):
    return spark.createDataFrame(rows, "line string, landed_at timestamp_ntz")


def test_log_parsing_edge_cases(spark):
    at = T(2026, 9, 2, 7, 15)
    raw = lines(
        spark,
        [
            ("# a comment", at),
            ("   # an indented comment is data", at),
            ("", at),
            ("    ", at),
            ("2026-09-01 intro-a Dev@X.example bounced", at),
            ("2026-09-01 intro-a dev@x.example <id@mx>", at),
            ("2026-09-01  intro-a dev@x.example", at),
            ("2026-09-01 intro-a", at),
            ("2026-09-31 intro-a dev@x.example", at),
            (" 2026-09-02 intro-b dev@y.example ", at),
            (" 2026-09-02 intro-b dev@y.example ", at),
        ],
    )
    staged = {tuple(r) for r in staging.stage_sends(raw).collect()}
    rows = staging.stage_sends(raw).collect()
    assert len(rows) == 6
    bounce = [r for r in rows if r.bounced]
    assert len(bounce) == 1 and bounce[0].address == "dev@x.example" and bounce[0].message_id is None
    assert [r.message_id for r in rows if r.message_id] == ["<id@mx>"]
    doubled = [r for r in rows if r.message_type == ""]
    assert len(doubled) == 1 and doubled[0].address == "intro-a"
    missing = [r for r in rows if r.address is None]
    assert len(missing) == 1 and missing[0].send_id is None and missing[0].bounced is False
    assert len([r for r in rows if r.message_type == "intro-b"]) == 2
    assert len(staged) == 5
    rejected = staging.rejected_lines(raw, "sends").collect()
    assert sorted(r.line for r in rejected) == ["   # an indented comment is data", "2026-09-31 intro-a dev@x.example"]
    reasons = {r.line: r.reason for r in staging.malformed_lines(raw, "sends").collect()}
    assert reasons["2026-09-01  intro-a dev@x.example"] == "empty_token"
    assert reasons["2026-09-01 intro-a"] == "too_few_tokens"
    assert reasons["2026-09-31 intro-a dev@x.example"] == "bad_date"


def test_status_priority_must_be_an_integer(spark):
    ok = spark.createDataFrame([(" A@x.example", "2", "sent", "s1", "app", None)], "email string, priority string, status string, slug string, app string, source string")
    assert staging.stage_lead_status(ok).first().priority == 2
    bad = spark.createDataFrame([("a@x.example", "high", "sent", "s1", "app", None)], ok.schema)
    with pytest.raises(Exception):
        staging.stage_lead_status(bad).collect()


LEAD_SCHEMA = (
    "landed_at timestamp_ntz, slug string, name string, developer string, url string, website string, rating string, "
    "reviews string, price string, launched string, cust_data string, store_data string, pcd string, "
    "categories array<string>, ai string, pre string, tier string, contact_email string, email_confidence string, "
    "email_source string, verify_result string, verify_quality string, verify_date string"
)
STATUS_SCHEMA = "landed_at timestamp_ntz, email string, priority string, status string, slug string, app string, source string"


def lead(at, slug, tier="A", email="a@x.example", rating="4.5", name="App"):
    return (at, slug, name, "Dev", "u", None, rating, "10", "p", "March 3, 2024", "yes", "no", "yes", ["c"], "yes",
            "A", tier, email, "HIGH (x)", "site", "ok", "good", "2026-01-02")


C1, C2, C3, C4 = T(2026, 6, 1, 7, 15), T(2026, 7, 1, 7, 15), T(2026, 8, 1, 7, 15), T(2026, 9, 1, 7, 15)


def history_inputs(spark):
    rows = [
        lead(C1, "keep"), lead(C2, "keep", rating="3.0"), lead(C3, "keep"), lead(C4, "keep"),
        lead(C1, "change"), lead(C2, "change", tier="B"), lead(C3, "change", tier="B"), lead(C4, "change", tier=None),
        lead(C1, "gone"), lead(C3, "gone"), lead(C4, "gone"),
        lead(C1, "clash"), lead(C2, "clash", tier="B"), lead(C2, "clash", tier="C"), lead(C3, "clash"),
        lead(C1, "twice"), lead(C1, "twice"),
        lead(C3, "late"),
    ]
    listing = spark.createDataFrame(rows, LEAD_SCHEMA)
    status = spark.createDataFrame([(C1, "a@x.example", "1", "unsent", "keep", "app", None)], STATUS_SCHEMA)
    return listing, status


def test_history_rules_and_replay_agree(spark):
    listing, status = history_inputs(spark)
    bulk_df = history.replay_history(snapshot_sources(listing, status))
    bulk = bulk_df.collect()
    runs = advance_history(spark, listing, status, fresh_folder(spark, "test-history"), backfill=False).collect()
    key = lambda r: (r.slug, r.valid_from)
    cols = ["slug", "tier", "status", "rating", "valid_from", "valid_to"]
    assert Counter(tuple(r[c] for c in cols) for r in bulk) == Counter(tuple(r[c] for c in cols) for r in runs)
    v = {}
    for r in sorted(bulk, key=key):
        v.setdefault(r.slug, []).append((r.tier, r.status, r.valid_from, r.valid_to))
    # An untracked change (rating) opens nothing, and the opening copy's rating stays.
    assert [(a, b, c, d) for a, b, c, d in v["keep"]] == [("A", "unsent", C1, C2), ("A", "none", C2, None)]
    # A tracked change closes and reopens; a value turning null is a change.
    assert [(t, f, e) for t, _, f, e in v["change"]] == [("A", C1, C2), ("B", C2, C4), (None, C4, None)]
    # Missing from a copy closes the version; coming back opens a new one.
    assert [(f, e) for _, _, f, e in v["gone"]] == [(C1, C2), (C3, None)]
    # Conflicting rows in a copy are quarantined: the version stays open through that
    # copy; the next copy changes its status (no status copy then) and the last drops it.
    assert [(f, e) for _, _, f, e in v["clash"]] == [(C1, C3), (C3, C4)]
    # Rows identical after staging count once.
    assert [(f, e) for _, _, f, e in v["twice"]] == [(C1, C2)]
    assert [(f, e) for _, _, f, e in v["late"]] == [(C3, C4)]
    deleted = {(r.slug, r.valid_from): r.returned for r in history.closed_by_deletion(bulk_df).collect()}
    assert deleted == {("gone", C1): True, ("twice", C1): False, ("late", C3): False, ("clash", C3): False}


def test_snapshot_run_rejects_old_time_and_ignores_unchanged_rerun(spark):
    listing, status = history_inputs(spark)
    folder = fresh_folder(spark, "test-rerun")
    h = advance_history(spark, listing, status, folder, backfill=False)
    src = snapshot_sources(listing, status).filter(F.col("landed_at") == F.lit(C4)).drop("landed_at")
    with pytest.raises(history.SnapshotRejected):
        history.snapshot_run(h, src, C4)
    again = history.snapshot_run(h, src, T(2026, 10, 1), check=True)
    assert sorted(map(tuple, again.select("slug", "valid_from", "valid_to").collect())) == sorted(
        map(tuple, h.select("slug", "valid_from", "valid_to").collect())
    )


def test_version_in_force_rules(spark):
    versions = spark.createDataFrame(
        [("s", T(2026, 6, 1, 7, 15), "v1"), ("s", T(2026, 7, 1, 0, 0), "v2"), ("s", T(2026, 8, 1, 7, 15), "v3")],
        "slug string, valid_from timestamp_ntz, lead_key string",
    )
    events = spark.createDataFrame(
        [("e0", "s", D(2026, 5, 1)), ("e1", "s", D(2026, 6, 1)), ("e2", "s", D(2026, 6, 2)), ("e3", "s", D(2026, 7, 1)),
         ("e4", "s", D(2026, 8, 1)), ("e5", "s", D(2026, 8, 2)), ("e6", "other", D(2026, 8, 2))],
        "id string, slug string, day date",
    )
    got = {r.id: (r.lead_key, r.matched) for r in temporal.version_in_force(events, versions, "slug", "day", "valid_from", "lead_key").collect()}
    assert got == {
        "e0": ("v1", "earliest"),
        "e1": ("v1", "earliest"),
        "e2": ("v1", "in_force"),
        "e3": ("v2", "in_force"),
        "e4": ("v2", "in_force"),
        "e5": ("v3", "in_force"),
    }


def brute_force_credit(replies, sends):
    """For each reply, the send of the latest day on or before it, smallest key among that day's."""
    out = {}
    for rid, addr, day in replies:
        cands = [(sday, sid) for sid, saddr, sday in sends if addr is not None and saddr == addr and sday <= day]
        if cands:
            latest = max(d for d, _ in cands)
            out[rid] = min(s for d, s in cands if d == latest)
        else:
            out[rid] = None
    return out


def test_asof_matches_brute_force(spark):
    rng = random.Random(7)
    addrs = ["hot@x"] * 6 + ["a@x", "b@x", None]
    sends = [(f"s{i:03d}", rng.choice(addrs[:-1]), D(2026, 6, 1) + dt.timedelta(days=rng.randint(0, 60))) for i in range(120)]
    replies = [(f"r{i:03d}", rng.choice(addrs), D(2026, 6, 1) + dt.timedelta(days=rng.randint(-5, 70))) for i in range(200)]
    s = spark.createDataFrame(sends, "send_id string, address string, sent_on date")
    r = spark.createDataFrame(replies, "reply_id string, address string, received_on date")
    got = temporal.asof_on_or_before(r, s, "address", "received_on", "sent_on", F.struct("send_id"), "min", "m")
    got = {row.reply_id: (row.m.send_id if row.m else None) for row in got.collect()}
    assert got == brute_force_credit(replies, sends)


def test_attribution_odd_cases(spark):
    fs = spark.createDataFrame(
        [
            ("s2", "k", "l", "c", D(2026, 9, 1), D(2026, 9, 1), "t", 1, "a@x", True, False, None),
            ("s1", "k", "l", "c", D(2026, 9, 1), D(2026, 9, 1), "t", 1, "a@x", False, True, None),
            ("s3", "k", "l", "c", D(2026, 9, 5), D(2026, 9, 5), "t2", 2, "a@x", False, True, None),
            ("s4", "k", "l", "c", D(2026, 9, 9), D(2026, 9, 9), "t", 1, "b@x", False, True, None),
        ],
        ", ".join(f"{c} {t}" for c, t in zip(facts.FACT_SENDS_COLUMNS, ["string"] * 4 + ["date", "date", "string", "int", "string", "boolean", "boolean", "string"])),
    )
    staged = spark.createDataFrame(
        [("r1", D(2026, 9, 1), "reply", "a@x"), ("r2", D(2026, 9, 7), "Reply", "a@x"), ("r3", D(2026, 9, 8), "reply", "b@x"),
         ("r4", D(2026, 9, 8), "close", None), ("r1", D(2026, 9, 1), "reply", "a@x")],
        "reply_id string, received_on date, kind string, address string",
    )
    got = {r.reply_id: r for r in facts.fact_replies(staged, fs).collect()}
    assert len(got) == 4
    assert got["r1"].send_id == "s1" and got["r1"].days_to_reply == 0
    assert got["r2"].send_id == "s1" and got["r2"].days_to_reply == 6 and got["r2"].is_human_reply is False
    assert got["r3"].send_id is None and got["r4"].send_id is None


def test_first_touch_gaps_take_the_earliest_later_touch_one(spark):
    fs = spark.createDataFrame(
        [
            ("s1", "k", "l", "c", D(2026, 9, 1), D(2026, 9, 1), "t", 1, "a@x", False, True, None),
            ("s4", "k", "l", "c", D(2026, 9, 9), D(2026, 9, 9), "t", 1, "b@x", False, True, None),
            ("s9", "k", "l", "c", D(2026, 9, 20), D(2026, 9, 20), "t", 1, "b@x", False, True, None),
            ("s5", "k", "l", "c", D(2026, 9, 3), D(2026, 9, 3), "t2", 2, "c@x", False, True, None),
            ("s7", "k", "l", "c", D(2026, 9, 12), D(2026, 9, 12), "t", 1, "d@x", True, False, None),
            ("s6", "k", "l", "c", D(2026, 9, 12), D(2026, 9, 12), "t", 1, "d@x", False, True, None),
        ],
        ", ".join(f"{c} {t}" for c, t in zip(facts.FACT_SENDS_COLUMNS, ["string"] * 4 + ["date", "date", "string", "int", "string", "boolean", "boolean", "string"])),
    )
    staged = spark.createDataFrame(
        [("r1", D(2026, 9, 2), "reply", "a@x"), ("r2", D(2026, 8, 30), "reply", "a@x"), ("r3", D(2026, 9, 8), "reply", "b@x"),
         ("r4", D(2026, 9, 8), "close", None), ("r5", D(2026, 9, 1), "reply", "c@x"), ("r6", D(2026, 9, 2), "bounce", "d@x"),
         ("r3", D(2026, 9, 8), "reply", "b@x")],
        "reply_id string, received_on date, kind string, address string",
    )
    fr = facts.fact_replies(staged, fs)
    got = {r.reply_id: (r.first_send_id, r.first_sent_on, r.gap_days) for r in facts.first_touch_gaps(fr, fs).collect()}
    assert got == {
        "r2": ("s1", D(2026, 9, 1), 2),
        "r3": ("s4", D(2026, 9, 9), 1),
        "r6": ("s6", D(2026, 9, 12), 10),
    }


def test_incremental_closed_form_equals_daily_runs(spark):
    fs = spark.createDataFrame([("s1", "k", "l", "c", D(2026, 6, 1), D(2026, 6, 1), "t", 1, "a@x", False, True, None)],
        ", ".join(f"{c} {t}" for c, t in zip(facts.FACT_SENDS_COLUMNS, ["string"] * 4 + ["date", "date", "string", "int", "string", "boolean", "boolean", "string"])))
    day = lambda m, d: T(2026, m, d, 7, 15)
    log = lines(spark, [
        ("2026-06-10 reply a@x", day(6, 11)),
        ("2026-06-20 reply a@x", day(6, 21)),
        ("2026-06-06 close a@x", day(6, 21)),   # 14 days behind the newest: inside
        ("2026-06-05 close a@x", day(6, 22)),   # 15 days behind: missed
        ("2026-07-20 reply a@x", day(7, 21)),
        ("2026-06-10 reply a@x", day(7, 28)),   # a repeat landing late
        ("2062-07-21 auto-ack a@x", day(7, 29)),  # swapped year digits push the window forward
        ("2026-07-30 reply a@x", day(7, 31)),
    ])
    staged = staging.stage_replies(log, keep=["landed_at"])
    closed = {r.reply_id for r in incremental.replayed_incremental_load(staged, fs).collect()}
    path = fresh_folder(spark, "test-incremental")
    dates = sorted({r[0] for r in log.select(F.to_date("landed_at")).distinct().collect()})
    for d in dates:
        visible = staging.stage_replies(log.filter(F.to_date("landed_at") <= F.lit(d)))
        incremental.load_replies(spark, path, visible, fs, 14)
    stepped = {r.reply_id for r in spark.read.parquet(path).collect()}
    assert closed == stepped
    assert len(stepped) == 5
    missed = incremental.missed_by_incremental(staged, fs).collect()
    assert sorted(str(r.received_on) for r in missed) == ["2026-06-05", "2026-07-30"]
    # Rerunning the last run changes nothing.
    incremental.load_replies(spark, path, staging.stage_replies(log), fs, 14)
    assert {r.reply_id for r in spark.read.parquet(path).collect()} == stepped


def test_merge_by_keys_is_idempotent(spark):
    path = fresh_folder(spark, "test-merge")
    base = spark.createDataFrame([(1, "a", 10), (2, "a", 20), (3, "b", 30)], "k int, p string, v int")
    incremental.merge_by_keys(spark, path, base, ["k"], "p")
    batch = spark.createDataFrame([(2, "a", 21), (4, "b", 40)], base.schema)
    incremental.merge_by_keys(spark, path, batch, ["k"], "p")
    incremental.merge_by_keys(spark, path, batch, ["k"], "p")
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "p", "v").collect())
    assert got == [(1, "a", 10), (2, "a", 21), (3, "b", 30), (4, "b", 40)]


def test_next_merge_completes_one_that_stopped(spark, monkeypatch):
    path = fresh_folder(spark, "test-merge")
    merge = lambda text: incremental.merge_by_keys(spark, path, spark.sql(f"select * from values {text} as t(k, v, p)"), ["k"], "p")
    merge("(1, 'a', 'x'), (2, 'b', 'x'), (3, 'c', 'y'), (4, 'd', 'z')")
    write = incremental._write_partitions

    def stop_halfway(df, path, partition_col, dynamic):
        write(df.where("p = 'x'").limit(0).union(df.where("p = 'x' and k = 1")), path, partition_col, dynamic)
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "_write_partitions", stop_halfway)
    with pytest.raises(RuntimeError):
        merge("(1, 'new', 'x'), (3, 'new', 'y')")
    assert spark.read.parquet(path).count() == 3
    monkeypatch.setattr(incremental, "_write_partitions", write)
    merge("(5, 'e', 'y')")
    found = sorted((r.k, r.v, r.p) for r in spark.read.parquet(path).collect())
    assert found == [(1, "new", "x"), (2, "b", "x"), (3, "new", "y"), (4, "d", "z"), (5, "e", "y")]


def test_changed_rows_name_the_columns(spark):
    table = lambda text: spark.sql(f"select * from values {text} as t(k, b, a)")
    before = table("(date'2027-01-04', '', 1), (date'2027-01-11', null, 2), (date'2027-01-18', 'x', 3), (date'2027-01-25', null, null)")
    after = table("(date'2027-01-04', null, 5), (date'2027-01-11', null, 2), (date'2027-02-01', 'x', 3), (date'2027-01-25', null, 0)")
    found = lambda b, a: sorted(tuple(r) for r in quality.changed_rows(b, a, "r", "k").collect())
    assert found(before, after) == [
        ("r", "2027-01-04", "changed", ["a", "b"]), ("r", "2027-01-18", "removed", []), ("r", "2027-01-25", "changed", ["a"]), ("r", "2027-02-01", "added", []),
    ]
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert found(after, before) == [(r, k, swapped[c], names) for r, k, c, names in found(before, after)]
    assert found(before, before) == []


def test_changed_rows_notice_a_value_that_moved_to_another_column(spark):
    table = lambda text: spark.sql(f"select * from values {text} as t(k, a, b, tags)")
    before = table("('x', 'v', null, array('p', null)), (null, 'v', 'w', null), ('z', 'v', 'w', array('p'))")
    after = table("('x', null, 'v', array(null, 'p')), (null, 'v', 'u', null), ('z', 'v', 'w', array('p'))")
    found = {r.row_key: (r.change, r.changed_columns) for r in quality.changed_rows(before, after, "r", "k").collect()}
    assert found == {"x": ("changed", ["a", "b", "tags"]), None: ("changed", ["b"])}


def test_fingerprint_laws(spark):
    a = spark.createDataFrame([("x", 1), ("y", None), ("", 2)], "s string, n int")
    fp = lambda df: quality.fingerprint(df, "r").first().content_hash
    assert fp(a) == fp(a.repartition(3).orderBy(F.desc("s")))
    assert fp(a) != fp(a.union(a.limit(1)))
    nulls = spark.createDataFrame([(None, 2)], "s string, n int")
    empty = spark.createDataFrame([("", 2)], "s string, n int")
    assert fp(nulls) != fp(empty)


def test_half_up_ratio_is_exact(spark):
    from mailyard.functions.columns import half_up_ratio

    pairs = [(n, d) for d in range(1, 120) for n in range(0, d + 1)]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", half_up_ratio("n", "d").alias("r"))
    from fractions import Fraction

    for r in df.collect():
        exact = Fraction(r.n, r.d) * 10000
        want = int(exact) + (1 if exact - int(exact) >= Fraction(1, 2) else 0)
        assert r.r == want / 10000


def test_landing_keeps_the_last_copy_of_each_day_and_replaces_only_that_day(spark):
    from mailyard.sources.raw import MAILBOX_STATUS_FILES_SCHEMA

    rows = [
        (T(2026, 9, 7, 7, 15), " A@x.example", "1", "sent", "s1", "app", None),
        (T(2026, 9, 7, 13, 42), "a@x.example", "1", "sent", "s1", "app", None),
        (T(2026, 9, 7, 13, 42), "a@x.example", "1", "sent", "s1", "app", None),
        (T(2026, 10, 5, 7, 15), "b@x.example", None, "queued", "s2", "app", "site"),
    ]
    df = spark.createDataFrame(rows, MAILBOX_STATUS_FILES_SCHEMA)
    root = fresh_folder(spark, "test-landing")
    copies.land_raw(df, root)
    landed = copies.read_landed(spark, root, MAILBOX_STATUS_FILES_SCHEMA).collect()
    assert sorted((r.load_date, r.landed_at.hour, r.email) for r in landed) == [
        (D(2026, 9, 7), 13, "a@x.example"), (D(2026, 9, 7), 13, "a@x.example"), (D(2026, 10, 5), 7, "b@x.example")
    ]
    rerun = spark.createDataFrame([(T(2026, 10, 5, 9, 0), "c@x.example", "2", "sent", "s3", "app", None)], df.schema)
    copies.land_raw(rerun, root)
    again = copies.read_landed(spark, root, MAILBOX_STATUS_FILES_SCHEMA)
    assert sorted(r.email for r in again.collect()) == ["a@x.example", "a@x.example", "c@x.example"]
    one_day = copies.read_landed(spark, root, MAILBOX_STATUS_FILES_SCHEMA, D(2026, 9, 7))
    assert one_day.count() == 2
    assert copies.latest_landed_at(df, as_of=T(2026, 9, 30)) == T(2026, 9, 7, 13, 42)
    assert copies.latest_landed_at(df, as_of=T(2026, 1, 1)) is None


def test_a_withheld_reply_is_added_exactly_once(spark):
    fs = spark.createDataFrame([("s1", "k", "l", "c", D(2026, 9, 3), D(2026, 9, 3), "t", 1, "a@x", False, True, None)],
        ", ".join(f"{c} {t}" for c, t in zip(facts.FACT_SENDS_COLUMNS, ["string"] * 4 + ["date", "date", "string", "int", "string", "boolean", "boolean", "string"])))
    at = T(2026, 9, 11, 7, 15)
    full = lines(spark, [("2026-09-02 auto-ack a@x", at), ("2026-09-10 reply a@x", at)])
    withheld = full.filter(~F.col("line").contains("reply a@x"))
    path = fresh_folder(spark, "test-withheld")
    incremental.load_replies(spark, path, staging.stage_replies(withheld), fs)
    assert spark.read.parquet(path).count() == 1
    incremental.load_replies(spark, path, staging.stage_replies(full), fs)
    after = spark.read.parquet(path)
    assert after.count() == 2
    assert after.filter("is_human_reply").first().days_to_reply == 7
    incremental.load_replies(spark, path, staging.stage_replies(full), fs)
    assert spark.read.parquet(path).count() == 2
    incremental.load_replies(spark, path, staging.stage_replies(full), fs, full_refresh=True)
    assert spark.read.parquet(path).count() == 2


def test_text_sources_read_with_fixed_schemas(spark, tmp_path):
    import json

    from mailyard.sources import files
    from mailyard.sources.raw import CAMPAIGNS_SCHEMA, LISTING_FILES_SCHEMA

    listing = [
        {"slug": "s1", "name": "App", "rating": "4,7", "reviews": "1,204", "launched": "March 3, 2024",
         "categories": ["Orders", "Orders"], "ai": "yes", "contact_email": "  Hello@X.example ", "email_confidence": "HIGH (mx)"},
        {"slug": "s2", "name": "Other", "rating": "4.2", "reviews": "12", "launched": "February 30, 2023",
         "categories": None, "ai": None, "contact_email": "", "email_confidence": ""},
    ]
    (tmp_path / "merged.json").write_text(json.dumps(listing))
    schema = type(LISTING_FILES_SCHEMA)([f for f in LISTING_FILES_SCHEMA.fields if f.name != "landed_at"])
    leads = {r.slug: r for r in staging.stage_leads(files.read_json_records(spark, str(tmp_path / "merged.json"), schema)).collect()}
    assert leads["s1"].rating is None and leads["s1"].review_count is None and leads["s1"].launched_on == D(2024, 3, 3)
    assert leads["s1"].category_count == 2 and leads["s1"].contact_email == "hello@x.example"
    assert leads["s1"].email_confidence == "HIGH" and leads["s1"].has_ai_signal is True
    assert leads["s2"].rating == 4.2 and leads["s2"].launched_on is None and leads["s2"].category_count is None
    assert leads["s2"].contact_email is None and leads["s2"].email_confidence is None and leads["s2"].has_ai_signal is None
    (tmp_path / "campaigns.csv").write_text(
        'campaign_id,campaign_name,variant,call_to_action,touches,first_sent_on,description\n'
        'a,"Intro, A",A,"say ""hi""",1,2026-06-08,x\n'
    )
    camp = files.read_csv_table(spark, str(tmp_path / "campaigns.csv"), CAMPAIGNS_SCHEMA).first()
    assert camp.campaign_name == "Intro, A" and camp.call_to_action == 'say "hi"' and camp.touches == 1
    (tmp_path / "sent.txt").write_text("# header\n2026-09-01 intro-a a@x.example bounced\n\n  # note\n")
    log = files.read_log_lines(spark, str(tmp_path / "sent.txt")).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    assert [r.bounced for r in staging.stage_sends(log).collect()] == [True]


def test_history_resumes_from_stored_runs(spark):
    listing, status = history_inputs(spark)
    folder = fresh_folder(spark, "test-resume")
    first = advance_history(spark, listing.filter(F.col("landed_at") <= F.lit(C2)), status, folder)
    assert first.count() > 0
    resumed = advance_history(spark, listing, status, folder)
    again = advance_history(spark, listing, status, folder)
    bulk = history.replay_history(snapshot_sources(listing, status))
    cols = ["slug", "tier", "status", "valid_from", "valid_to"]
    assert Counter(tuple(r) for r in resumed.select(cols).collect()) == Counter(tuple(r) for r in bulk.select(cols).collect())
    assert Counter(tuple(r) for r in again.select(cols).collect()) == Counter(tuple(r) for r in bulk.select(cols).collect())
    # The first call backfills two copies as one run; the next applies the other two.
    assert spark.read.parquet(folder + "/versions").select("run").distinct().count() == 3


def test_likely_matches_keep_every_wanted_row_and_few_others(spark):
    rows = spark.range(40_000).select(F.col("id").cast("string").alias("a"), (F.col("id") % 7).alias("b"), F.lit("text").alias("t"))
    wanted = rows.filter("b = 3").select("a", "b")
    kept = likely_matches(rows, wanted, ["a", "b"])
    assert kept.columns == rows.columns
    assert kept.filter("b = 3").count() == wanted.count() and kept.filter("b <> 3").count() < 0.2 * 40_000
    assert likely_matches(rows, wanted.limit(0), ["a", "b"]).count() == 0


def test_likely_matches_leave_out_nearly_all_others(spark):
    rows = spark.range(200_000).select(F.concat(F.lit("lead-"), "id").alias("slug"), "id")
    kept = likely_matches(rows, rows.filter("id < 20000"), ["slug"])
    assert kept.filter("id < 20000").count() == 20_000 and kept.filter("id >= 20000").count() < 0.05 * 180_000


def test_rows_that_differ_only_in_which_value_is_missing_conflict(spark):
    at = T(2026, 9, 1, 7, 15)
    listing = spark.createDataFrame([lead(at, "s", name=None), lead(at, "s", name="Dev")[:3] + (None,) + lead(at, "s")[4:], lead(at, "ok"), lead(at, "ok")], LEAD_SCHEMA)
    versions, held = history.split_replay(replay_copies(listing, spark.createDataFrame([], STATUS_SCHEMA)))
    assert [r.slug for r in versions.collect()] == ["ok"] and [(r.slug, r.distinct_rows) for r in held.collect()] == [("s", 2)]


def test_one_day_is_landed_by_several_tasks(spark, tmp_path):
    rows = spark.createDataFrame([lead(T(2026, 9, 1, 7, 15), f"s{k}") for k in range(40)], LEAD_SCHEMA).repartition(4)
    copies.land_raw(rows, str(tmp_path / "landed"))
    assert len(list((tmp_path / "landed").glob("load_date=2026-09-01/part-*.parquet"))) == 4
    assert spark.read.parquet(str(tmp_path / "landed")).count() == 40
