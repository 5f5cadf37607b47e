"""The sends fact kept between runs against a full build after every landing. All rows are made up."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from mailyard.operators import facts, history, staging
from mailyard.operators.sends_upkeep import SendsFact
from mailyard.plans.warehouse import catch_up_sends, snapshot_sources
from mailyard.session import fresh_folder
from mailyard.sources import copies
from mailyard.sources.raw import LISTING_FILES_SCHEMA, LOG_LINES_SCHEMA, MAILBOX_STATUS_FILES_SCHEMA, MESSAGE_TYPES_SCHEMA, RawInputs

from test_state import files


def at(day, hour=7):
    return dt.datetime(2026, 9, day, hour, 15)


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


@pytest.fixture(scope="module")
def raw(spark):
    # a is renamed and later deleted, b comes late, c takes over the address of a, d changes tier.
    listing = lambda day, slug, address, tier="A": {"landed_at": at(day), "slug": slug, "contact_email": address, "tier": tier}
    listings = [
        listing(2, "a", "hi@a.example"), listing(2, "d", "hi@d.example"), listing(5, "a", "hi@a.example", "B"), listing(5, "b", "hi@b.example"),
        listing(5, "d", "hi@d.example", "B"), listing(8, "c", "hi@a.example"), listing(8, "b", None), listing(8, "d", "hi@d.example", "B"),
    ]
    statuses = [{"landed_at": at(d), "email": "hi@d.example", "status": "sent", "slug": s} for d, s in ((2, "d"), (5, "d"), (8, "nobody"))]
    log = [
        (1, "2026-08-31 pitch hi@a.example <m9>"), (2, "# comment"), (3, "2026-09-02 pitch hi@a.example"), (3, "2026-09-02 pitch hi@b.example bounced"),
        (3, "2026-09-02 unknown hi@a.example"), (4, "2026-09-02 pitch hi@a.example <m2>"), (4, "2026-09-02 pitch hi@a.example <m2>"),
        (5, "2026-09-04 pitch hi@d.example <m3>"), (6, "2026-09-06 pitch hi@d.example <m4>"), (6, "2026-09-06 pitch nobody@x.example"),
        (7, "2026-09-02 pitch hi@a.example bounced"), (7, "2026-10-01 pitch hi@a.example"), (9, "2026-08-31 pitch hi@a.example <m1>"), (9, "2026-09-31 pitch hi@a.example"),
    ]
    lines = [{"landed_at": at(day, 9), "line": line} for day, line in log]
    types = [{"message_type": "pitch", "campaign_id": "c", "touch_number": 1}]
    return RawInputs(
        table(spark, LISTING_FILES_SCHEMA, listings), table(spark, MAILBOX_STATUS_FILES_SCHEMA, statuses), table(spark, LOG_LINES_SCHEMA, lines),
        table(spark, LOG_LINES_SCHEMA, []), None, table(spark, MESSAGE_TYPES_SCHEMA, types),
    )


def full_build(raw, day):
    """The whole fact from all that had landed by the end of a day, by send_id."""
    end = F.lit(at(day, 23))
    listings, statuses, lines = (df.filter(F.col("landed_at") <= end) for df in (raw.listing_files, raw.mailbox_status_files, raw.send_lines))
    if day < 2:  # no listing so far
        return {}
    versions, _ = history.split_replay(history.replay_history(snapshot_sources(listings, statuses), quarantine=True))
    leads, status = staging.stage_leads(copies.latest_copy(listings)), staging.stage_lead_status(copies.latest_copy(statuses))
    return by_id(facts.fact_sends(staging.stage_sends(lines), raw.message_types, status, leads, history.dim_lead(versions)))


def by_id(fact):
    return {r.send_id: tuple(r) for r in fact.select(*facts.FACT_SENDS_COLUMNS).collect()}


def test_every_date_changes_what_a_full_build_would(spark, raw, monkeypatch):
    folder, before, want = fresh_folder(spark, "test-sends"), {}, []
    for day in range(1, 10):
        now = full_build(raw, day)
        want.append((dt.date(2026, 9, day), len(now.keys() - before.keys()), sum(before[k] != now[k] for k in now.keys() & before.keys()), len(before.keys() - now.keys()), len(now)))
        before = now
    assert sum(w[2] for w in want) >= 3 and sum(w[3] for w in want) >= 1

    # The first call stops after it has written the rows of its last run, and the second does that run again.
    write = SendsFact._write

    def stop(self, run, states):
        months = write(self, run, states)
        if run == 2:
            raise InterruptedError
        return months

    monkeypatch.setattr(SendsFact, "_write", stop)
    with pytest.raises(InterruptedError):
        catch_up_sends(spark, raw.as_of(at(7, 23)), folder)
    monkeypatch.undo()
    fact = catch_up_sends(spark, raw, folder)
    assert [tuple(r) for r in fact.changes().orderBy("run_date").collect()] == want
    assert by_id(fact.fact()) == before

    stored = files(folder.removeprefix("file:"))
    assert by_id(catch_up_sends(spark, raw, folder).fact()) == before and files(folder.removeprefix("file:")) == stored
    refreshed = catch_up_sends(spark, raw, folder, full_refresh=True)
    assert by_id(refreshed.fact()) == before and refreshed.last.total == len(before)

    # A date that only repeats known lines is reported, and no row is written again.
    rows = os.path.join(folder.removeprefix("file:"), "sends", "rows")
    stored = files(rows)
    quiet = table(spark, LOG_LINES_SCHEMA, [{"landed_at": at(10), "line": "2026-09-06 pitch hi@d.example <m4>"}])
    last = catch_up_sends(spark, replace(raw, send_lines=raw.send_lines.union(quiet)), folder).last.dates[-1]
    assert tuple(last) == (dt.date(2026, 9, 10), 0, 0, 0, len(before)) and files(rows) == stored


def test_copies_that_landed_before_the_first_call_make_one_run_of_the_history(spark, raw):
    folder = fresh_folder(spark, "test-sends-history")
    fact = catch_up_sends(spark, raw, folder)
    applied = spark.read.parquet(os.path.join(folder, "history", "applied"))
    assert {(r.run, r.landed_at) for r in applied.collect()} == {(0, at(2)), (0, at(5)), (0, at(8))}
    assert by_id(fact.fact()) == full_build(raw, 9)
