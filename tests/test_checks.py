"""Each data check reports a planted fault and stays silent on clean rows."""

import datetime as dt

import pytest

from mailyard.operators import history, quality

D = dt.date


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("values, found", [(["a", "b", None, None], []), (["a", "b", "a"], [("t", "k", "a", 2)])])
def test_unique(spark, values, found):
    assert rows(quality.check_unique({"t": spark.createDataFrame([(v,) for v in values], "k string")}, [("t", "k")])) == found


@pytest.mark.parametrize("values, found", [(["a", ""], []), (["a", None, None], [("t", "k", 2)])])
def test_not_null(spark, values, found):
    assert rows(quality.check_not_null({"t": spark.createDataFrame([(v,) for v in values], "k string")}, [("t", ["k"])])) == found


@pytest.mark.parametrize("values, found", [(["A", "B", None], []), (["A", "a", "a"], [("t", "k", "a", 2)])])
def test_accepted_values_from_a_list_and_from_a_relation(spark, values, found):
    relations = {"t": spark.createDataFrame([(v,) for v in values], "k string"), "known": spark.createDataFrame([("A",), ("B",), (None,)], "k string")}
    for accepted in (["A", "B"], ("known", "k")):
        assert rows(quality.check_accepted_values(relations, [("t", "k", accepted)])) == found


@pytest.mark.parametrize("values, found", [([1, 1, None], []), ([1, 7, 7], [("child", "k", "7", 2)])])
def test_relationships(spark, values, found):
    relations = {"child": spark.createDataFrame([(v,) for v in values], "k int"), "parent": spark.createDataFrame([(1,), (None,)], "k int")}
    assert rows(quality.check_relationships(relations, [("child", "k", "parent", "k")])) == found


def test_row_counts(spark):
    assert rows(quality.check_row_counts_match(spark.range(3), spark.range(3))) == []
    assert rows(quality.check_row_counts_match(spark.range(4), spark.range(3))) == [(4, 3)]


def test_funnel_sums(spark):
    weekly = spark.createDataFrame([(2, 1), (1, 0)], "emails_sent long, human_replies long")
    replies = spark.createDataFrame([(True,), (False,)], "is_human_reply boolean")
    assert rows(quality.check_funnel_sums(weekly, spark.range(3), replies)) == []
    assert rows(quality.check_funnel_sums(weekly, spark.range(4), replies)) == [(3, 4, 1, 1)]


def test_dates_of_replies(spark):
    staged = spark.createDataFrame([("r1", D(2027, 1, 1)), ("r2", D(2027, 1, 2)), ("r3", None)], "reply_id string, received_on date")
    assert rows(quality.check_no_future_dates(staged, D(2027, 1, 2))) == []
    assert rows(quality.check_no_future_dates(staged, D(2027, 1, 1))) == [("r2", D(2027, 1, 2))]
    loaded = spark.createDataFrame([("r1", 0), ("r2", None), ("r3", -1)], "reply_id string, days_to_reply int")
    assert rows(quality.check_replies_follow_sends(loaded)) == [("r3", -1)]


def test_one_current_version(spark):
    dim = spark.createDataFrame([("a", True), ("a", False), ("b", True), ("b", True), ("c", False)], "slug string, is_current boolean")
    assert rows(history.current_version_counts(dim)) == [("b", 2)]
