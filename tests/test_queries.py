"""Named jobs whose results are estimates, files or laws rather than fixed rows."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from mailyard.plans import queries
from mailyard.session import fresh_folder

from conftest import data_dir


def test_approx_distinct_addresses_are_close(spark):
    root = data_dir("sf0.01")
    got = {r.week_start: (r.sends, r.addresses) for r in queries.approx_mailed_addresses_by_week(spark, root).collect()}
    fs = queries.build_fact_sends(spark, root)
    exact = fs.groupBy(F.trunc("sent_on", "week").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("address").alias("d")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        sends, est = got[r.w]
        assert sends == r.n
        if r.d < 100:
            assert est == r.d
        else:
            assert abs(est - r.d) <= 0.05 * r.d


def test_approx_quantiles_are_data_values_near_the_rank(spark):
    root = data_dir("sf0.01")
    got = {r.message_type: r for r in queries.approx_days_to_reply_quantiles(spark, root).collect()}
    fr = queries.build_fact_replies(spark, root).filter("is_human_reply AND days_to_reply IS NOT NULL")
    for mt, group in fr.groupBy("message_type").agg(F.sort_array(F.collect_list("days_to_reply")).alias("v")).collect():
        r = got[mt]
        n = len(group)
        assert r.replies == n
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            assert value in group
            ranks = [i for i, v in enumerate(group) if v == value]
            assert min(abs(i - q * n) for i in ranks) <= max(1, 0.01 * n) + 1


def test_export_writes_sorted_csv_with_plain_decimals(spark):
    root = data_dir("sf0.01")
    target = fresh_folder(spark, "test-export")
    counts = {r.export: r.rows for r in queries.export_marts_csv(spark, root, target, single_file=True).collect()}
    assert counts["weekly_funnel"] == queries.weekly_funnel(spark, root).count()
    assert counts["build_dim_campaign"] == 4
    files = glob.glob(os.path.join(target, "reply_rate_by_message_type", "part-*.csv"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert text.splitlines()[0].startswith("message_type,campaign_id,touch_number")
    assert "E-" not in text
    firsts = [line.split(",")[-2] for line in text.splitlines()[1:]]
    assert firsts == sorted(firsts)
    header = open(glob.glob(os.path.join(target, "build_dim_campaign", "part-*.csv"))[0], encoding="utf-8").readline()
    assert "description" not in header


def test_rerun_fingerprints_are_identical(spark):
    rows = queries.compare_runs(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 15
    assert all(r.identical and r.rows_before == r.rows_after for r in rows)


def test_check_report_lists_every_check(spark):
    report = queries.check_report(spark, data_dir("sf0.001")).collect()
    checks = {(r.relation, r.check) for r in report}
    assert len(checks) == len(report) == 68
    assert ("build_fact_replies", "not_null:send_id") in checks
    assert ("build_dim_lead", "check_one_current_version") in checks
    assert all(r.failures >= 0 for r in report)


def test_daily_build_rerun_with_the_same_state_changes_nothing(spark):
    root = data_dir("sf0.001")
    state = fresh_folder(spark, "test-daily")
    first = sorted(map(tuple, queries.daily_build(spark, root, state).collect()))
    runs = spark.read.parquet(os.path.join(state, "history", "versions")).select("run").distinct().count()
    second = sorted(map(tuple, queries.daily_build(spark, root, state).collect()))
    assert first == second
    assert spark.read.parquet(os.path.join(state, "history", "versions")).select("run").distinct().count() == runs
    loaded = spark.read.parquet(os.path.join(state, "fact_replies"))
    assert loaded.count() == queries.build_fact_replies(spark, root).count()
