"""State kept between daily runs: the lead history, the replies fact and the landed copies."""

import datetime as dt
import os
import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from mailyard.operators import facts, history, incremental, staging
from mailyard.plans import queries
from mailyard.plans.warehouse import Warehouse, advance_history
from mailyard.session import fresh_folder, stored_once
from mailyard.sources import copies
from mailyard.sources.raw import RawInputs

from conftest import data_dir
from test_operators import C1, C2, C3, C4, history_inputs, lines


def files(folder):
    return {os.path.join(d, n): os.path.getmtime(os.path.join(d, n)) for d, _, names in os.walk(folder) for n in names}


def test_a_new_copy_rewrites_no_closed_version_and_an_old_one_is_rejected(spark):
    listing, status = history_inputs(spark)
    folder = fresh_folder(spark, "test-in-place")
    upto = lambda *times: listing.filter(F.col("landed_at").isin(*[F.lit(t) for t in times]))
    advance_history(spark, upto(C1, C3), status, folder)
    path = folder.removeprefix("file:")
    before = files(path)
    assert before
    advance_history(spark, upto(C1, C3, C4), status, folder)
    after = files(path)
    assert {f: after.get(f) for f in before} == before
    with pytest.raises(history.SnapshotRejected):
        advance_history(spark, upto(C1, C2, C3, C4), status, folder)
    advance_history(spark, upto(C1, C3, C4), status, folder)
    assert files(path) == after


@pytest.mark.parametrize("name", ["listing_files", "mailbox_status_files"])
def test_a_daily_build_stops_at_a_copy_that_comes_in_late(spark, tmp_path, name):
    root, state = str(tmp_path / "raw"), fresh_folder(spark, "test-late")
    shutil.copytree(data_dir("sf0.001"), root)
    whole = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
    late = copies.copy_times(whole)[1]
    before = replace(RawInputs.from_folder(spark, root), **{name: whole.filter(F.col("landed_at") != F.lit(late))})
    before.landed_under(os.path.join(state, "landed"))
    with pytest.raises(history.SnapshotRejected, match=str(late)):
        queries.daily_build(spark, root, state)


def test_a_copy_replaced_on_its_day_is_known_but_a_late_one_of_that_day_is_not(spark, tmp_path):
    at = lambda *hours: spark.createDataFrame([(dt.datetime(2026, 6, 1, h), "a") for h in hours], "landed_at timestamp_ntz, slug string")
    root = str(tmp_path / "landed")
    for hours in ([8], [8, 12], [8, 12]):
        assert [r.landed_at.hour for r in copies.land_new_copies(at(*hours), root).collect()] == [hours[-1]]
    with pytest.raises(history.SnapshotRejected):
        copies.land_new_copies(at(8, 10, 12), root)


def test_replies_loaded_in_two_calls_equal_those_loaded_in_one(spark):
    types = ["string"] * 4 + ["date", "date", "string", "int", "string", "boolean", "boolean", "string"]
    day = lambda m, d: dt.datetime(2026, m, d, 7, 15)
    sent = [("s1", "k", "l", "c", dt.date(2026, 6, 1), dt.date(2026, 6, 1), "t", 1, "a@x.example", False, True, None)]
    sends = spark.createDataFrame(sent, ", ".join(f"{c} {t}" for c, t in zip(facts.FACT_SENDS_COLUMNS, types, strict=True)))
    # Made-up inbox log: the third line lands too late for its window.
    log = lines(spark, [
        ("2026-06-10 reply a@x.example", day(6, 11)), ("2026-07-20 reply a@x.example", day(7, 21)),
        ("2026-06-12 close a@x.example", day(7, 22)), ("2026-07-15 auto-ack a@x.example", day(7, 23)),
    ])
    staged = staging.stage_replies(log, keep=["landed_at"])
    early = F.col("landed_at") < F.lit(day(7, 22))

    def load(folder, some=F.lit(True)):
        loaded = incremental.catch_up_replies(spark, folder, staged.filter(some), sends, 14, log.filter(some))
        return sorted(str(r.received_on) for r in loaded.collect())

    folder = fresh_folder(spark, "test-catch-up")
    assert load(folder, early) == ["2026-06-10", "2026-07-20"]
    assert load(folder) == load(fresh_folder(spark, "test-at-once")) == ["2026-06-10", "2026-07-15", "2026-07-20"]
    before = files(folder.removeprefix("file:"))
    assert load(folder) == ["2026-06-10", "2026-07-15", "2026-07-20"] and files(folder.removeprefix("file:")) == before


def test_a_past_funnel_counts_only_what_had_landed(spark):
    root, landed = data_dir("sf0.001"), fresh_folder(spark, "test-landed")
    assert queries.rebuild_from_landed_copies(spark, root, dt.datetime(2020, 1, 1), landed).count() == 0
    funnel = queries.rebuild_from_landed_copies(spark, root, landed=landed)
    raw = RawInputs.from_folder(spark, root)
    sends = staging.stage_sends(raw.send_lines.filter(F.col("landed_at") <= F.lit(queries.REPORTED_AT)))
    known = sends.filter("send_id is not null").join(raw.message_types, "message_type", "left_semi").select("send_id").distinct()
    assert 0 < funnel.agg(F.sum("emails_sent")).first()[0] <= known.count()


def test_sends_need_no_values_of_the_listings(spark):
    w = Warehouse.from_folder(spark, data_dir("sf0.001"))
    sends = w.fact_sends.select("slug", "lead_key").distinct()
    # Only where versions start is known so far; the wide rows of the listings haven't been moved.
    assert sends.count() > 0 and not os.path.exists(w.path("dim_lead").removeprefix("file:"))
    assert sends.join(w.dim_lead, ["slug", "lead_key"], "left_anti").count() == 0
    assert w.lead_version_keys.exceptAll(w.dim_lead.select("slug", "valid_from", "lead_key")).count() == 0
    assert w.lead_version_keys.count() == w.dim_lead.count()


def test_the_training_set_fetches_only_the_leads_it_names(spark):
    w = Warehouse.from_folder(spark, data_dir("sf0.001"))
    some = stored_once(w.lead_version_keys.orderBy("lead_key").limit(5), "test-some-leads")
    fetched = w.lead_versions_of(some)
    assert fetched.join(some, "lead_key", "left_semi").count() == 5 and fetched.count() < 0.2 * w.lead_version_keys.count()
    assert not os.path.exists(w.path("dim_lead").removeprefix("file:"))
    same = w.dim_lead.join(some, "lead_key", "left_semi")
    assert same.exceptAll(fetched).count() == 0
