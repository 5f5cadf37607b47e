"""One small outreach campaign, from its source files to the marts, against rows worked out by hand.

All listings, addresses and log lines are made up for the test.
"""

import datetime as dt
import json
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mailyard.operators import marts
from mailyard.plans import queries
from mailyard.plans.warehouse import Warehouse
from mailyard.sources.raw import RawInputs

from conftest import data_dir

D = dt.date


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("campaign")
    leads = [
        {"slug": f"app-{k}", "name": f"App {k}", "developer": "Dev", "url": "u", "rating": 4.5, "reviews": 10, "price": "Free", "launched": "March 3, 2024",
         "categories": ["Sales"], "ai": "yes", "tier": "A", "pre": "A", "contact_email": f"Hi@app{k}.example ", "email_confidence": "HIGH (site)"}
        for k in range(1, 6)
    ]
    (folder / "merged.json").write_text(json.dumps(leads))
    (folder / "verify-input.csv").write_text("email,priority,status,slug,app,source\n" + "".join(f"hi@app{k}.example,1,sent,app-{k},App {k},site\n" for k in range(1, 6)))
    (folder / "sent.txt").write_text(
        "# made up\n2026-09-01 pitch hi@app1.example <m1>\n2026-09-01 pitch hi@app2.example bounced\n2026-09-02 research hi@app3.example <m3>\n"
        "2026-09-03 pitch-c hi@app4.example <m4>\n2026-09-08 pitch-c-t2 hi@app4.example <m5>\n2026-09-08 research hi@app5.example <m6>\n"
    )
    (folder / "replies.txt").write_text("2026-09-02 auto-ack hi@app1.example\n2026-09-10 reply hi@app4.example\n")
    (folder / "campaigns.csv").write_text(
        "campaign_id,campaign_name,variant,call_to_action,touches,first_sent_on,description\n"
        "pitch-b,Pitch,b,reply,1,2026-09-01,x\nresearch,Research,a,reply,1,2026-09-02,x\npitch-c,Pitch C,c,reply,2,2026-09-03,x\n"
    )
    (folder / "message_types.csv").write_text("message_type,campaign_id,touch_number\npitch,pitch-b,1\nresearch,research,1\npitch-c,pitch-c,1\npitch-c-t2,pitch-c,2\n")
    return Warehouse(spark, RawInputs.from_source_files(spark, str(folder), dt.datetime(2026, 9, 11, 7, 15)))


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_facts(build):
    sends = rows(build.fact_sends, "address", "campaign_id", "touch_number", "bounced", "delivered")
    assert sends == [
        ("hi@app1.example", "pitch-b", 1, False, True), ("hi@app2.example", "pitch-b", 1, True, False), ("hi@app3.example", "research", 1, False, True),
        ("hi@app4.example", "pitch-c", 1, False, True), ("hi@app4.example", "pitch-c", 2, False, True), ("hi@app5.example", "research", 1, False, True),
    ]
    assert rows(build.fact_replies, "kind", "campaign_id", "days_to_reply", "is_human_reply") == [("auto-ack", "pitch-b", 1, False), ("reply", "pitch-c", 7, True)]


def test_weekly_funnel(build):
    columns = ("week_start", "iso_week_label", "leads_first_contacted", "emails_sent", "first_touches", "bounced", "delivered", "human_replies", "machine_responses")
    assert rows(build.mart_weekly_funnel, *columns) == [(D(2026, 8, 31), "2026-W36", 4, 4, 4, 1, 3, 0, 1), (D(2026, 9, 7), "2026-W37", 1, 2, 1, 0, 2, 1, 0)]


def test_reply_rates(build):
    columns = ("message_type", "sends", "bounced", "delivered", "human_replies", "reply_rate", "first_sent_on", "last_sent_on")
    assert rows(build.mart_reply_rate_by_message_type, *columns) == [
        ("pitch", 2, 1, 1, 0, 0.0, D(2026, 9, 1), D(2026, 9, 1)), ("pitch-c", 1, 0, 1, 1, 1.0, D(2026, 9, 3), D(2026, 9, 3)),
        ("pitch-c-t2", 1, 0, 1, 0, 0.0, D(2026, 9, 8), D(2026, 9, 8)), ("research", 2, 0, 2, 0, 0.0, D(2026, 9, 2), D(2026, 9, 8)),
    ]


def test_funnel_stages(build):
    stages = marts.funnel_stages(build.stg_leads, build.stg_lead_status, build.mart_weekly_funnel, build.mart_reply_rate_by_message_type)
    # Five listings, addresses and leads contacted; six sends, one of them bounced; two answers, one of them by a person.
    assert [r.n for r in stages.orderBy("stage_order").collect()] == [5, 5, 5, 6, 5, 2, 1]
    assert len({r.stage for r in stages.collect()}) == 7


def test_first_touch_ties(spark):
    day = D(2026, 9, 1)
    sends = [("b", "late", D(2026, 9, 2), 1), ("c", "b", day, 1), ("e", "a", day, 1), ("d", "a", day, 1), ("a", "a", D(2026, 8, 1), 2)]
    df = spark.createDataFrame([("s", i, c, d, n, "k", "x@s.example") for i, c, d, n in sends], "slug string, send_id string, campaign_id string, sent_on date, touch_number int, lead_key string, address string")
    assert [(r.send_id, r.campaign_id) for r in marts.first_touch_per_lead(df).collect()] == [("d", "a")]


def test_training_set_and_bounces_by_domain(build):
    assert [r[1] for r in rows(build.mart_ml_training_set, "slug", "replied")] == [False, False, False, True, False]
    bounces = rows(marts.bounce_rate_by_domain(build.fact_sends), "domain", "campaign_id", "sends", "bounced", "delivered", "bounce_rate")
    assert len(bounces) == 5 and bounces[1] == ("app2.example", "pitch-b", 1, 1, 0, 1.0)


def test_a_build_follows_its_input_files(spark, tmp_path):
    given = data_dir("sf0.001")
    for name in os.listdir(given):
        shutil.copyfile(os.path.join(given, name), tmp_path / name)
    count = lambda: queries.stage_replies(spark, str(tmp_path)).count()
    before = count()
    log = str(tmp_path / "reply_lines.parquet")
    lines = pq.read_table(log)
    late = {"line": ["2026-10-01 reply late@made-up.example"], "landed_at": [lines["landed_at"][0].as_py()]}
    pq.write_table(pa.concat_tables([lines, pa.table(late, schema=lines.schema)]), log + ".new")
    os.replace(log + ".new", log)
    assert count() == before + 1
