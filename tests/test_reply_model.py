"""Laws of the reply model, and the choice of leads to score. All leads are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailyard.operators import marts
from mailyard.plans import queries

COLUMNS = (
    "slug string, sent_on date, campaign_id string, tier string, declares_protected_customer_data boolean, has_ai_signal boolean, email_confidence string, "
    "verify_result string, rating double, review_count int, launched_year int, category_count int, mailbox_role string, replied boolean"
)


def lead(k, campaign="pitch", tier="A", rating=4.0, role="hello", replied=False):
    return (f"s{k}", dt.date(2026, 9, 1), campaign, tier, None, k % 2 == 0, "HIGH", "", rating, 10, 2024, 1, role, replied)


@pytest.fixture(scope="module")
def training(spark):
    return spark.createDataFrame([lead(k, "pitch" if k % 3 else "research", "AB"[k % 2], rating=None if k % 7 == 0 else k % 5 + 0.5, replied=k % 5 > 2) for k in range(120)], COLUMNS)


def test_only_leads_never_mailed_are_scored(spark):
    fields = "slug string, lead_key string, is_current boolean, contact_email string, tier string, declares_protected_customer_data boolean, has_ai_signal boolean, email_confidence string, verify_result string, rating double, review_count int, launched_on date, category_count int"
    rest = ("A", None, None, "HIGH", "ok", 4.5, 3, dt.date(2024, 5, 1), 2)
    dim = spark.createDataFrame([
        ("new", "k1", True, "hi@new.example", *rest), ("new", "k0", False, "old@new.example", *rest), ("mailed", "k2", True, "hi@mailed.example", *rest),
        ("moved", "k3", True, "now@moved.example", *rest), ("silent", "k4", True, None, *rest), ("gone", "k5", False, "hi@gone.example", *rest),
    ], fields)
    staged = spark.createDataFrame([("hi@mailed.example",), ("then@moved.example",), (None,)], "address string")
    sends = spark.createDataFrame([("moved",)], "slug string")
    assert [(r.slug, r.contact_email, r.mailbox_role, r.launched_year) for r in marts.uncontacted_leads(dim, staged, sends).collect()] == [("new", "hi@new.example", "hi", 2024)]
