"""Source files: values survive them unchanged, and damaged records are kept apart. All rows are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import Row

from mailyard.sources.files import export_csv, read_csv_table, read_json_records
from mailyard.sources.raw import RawInputs

ODD_TEXTS = [None, "", " ", "  padded\t", 'say "hi"', '"', "a,b", "two\nlines", "dos\r\nlines", "\n", "\\", '\\"', "#", "é日本😀", "0"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_an_export_reads_back_unchanged(spark, tmp_path, ansi):
    numbers = [None, 0.0, -0.0005, 5e-7, 1.5, 12345678.25, 1e-30, 100.0]
    rows = [(k, t, numbers[k % len(numbers)], t) for k, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "k int, t string, x double, last string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        export_csv(df, str(tmp_path / "out"), ["k"])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [tuple(r) for r in read_csv_table(spark, str(tmp_path / "out"), df.schema).orderBy("k").collect()] == rows
    written = [r.x for r in spark.read.csv(str(tmp_path / "out"), header=True, multiLine=True, escape='"').orderBy("x").collect()]
    assert {"0", "-0.0005", "0.0000005", "12345678.25", "100"} < set(written)


def test_damaged_records_are_kept_apart(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,t\n1,fine\n2\n3,"x\ny",more\nfour,text\n5,""\n')
    schema = spark.createDataFrame([], "n int, t string").schema
    rows = read_csv_table(spark, str(tmp_path / "a.csv"), schema, "damaged").collect()
    assert [(r.n, r.t) for r in rows if r.damaged is None] == [(1, "fine"), (5, "")]
    assert [r.damaged.split(",")[0].strip() for r in rows if r.damaged is not None] == ["2", "3", "four"]

    records = [{"s": "a", "tags": ["x", None]}, {"s": 4.7, "tags": "no list"}, {"tags": []}, {"s": "", "tags": None}]
    (tmp_path / "a.json").write_text(json.dumps(records))
    schema = spark.createDataFrame([], "s string, tags array<string>").schema
    rows = read_json_records(spark, str(tmp_path / "a.json"), schema, "damaged").collect()
    assert [(r.s, r.tags) for r in rows if r.damaged is None] == [("a", ["x", None]), (None, []), ("", None)]
    assert [json.loads(r.damaged) for r in rows if r.damaged is not None] == [{"s": "4.7", "tags": "no list"}]
    (tmp_path / "cut.json").write_text(json.dumps(records)[:-20])
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        read_json_records(spark, str(tmp_path / "cut.json"), schema).collect()


def test_source_files_become_raw_tables(spark, tmp_path):
    (tmp_path / "merged.json").write_text(json.dumps([{"slug": "a", "name": "two\nlines", "categories": ["x"]}, {"slug": "b", "categories": "broken"}]))
    (tmp_path / "verify-input.csv").write_text('email,priority,status,slug,app,source\n a@x.example,1,sent,a,"A, Inc.",\nb@x.example,2\n')
    (tmp_path / "campaigns.csv").write_text("campaign_id,campaign_name,variant,call_to_action,touches,first_sent_on,description\nc,C,a,reply,2,2026-09-01,x\n")
    (tmp_path / "message_types.csv").write_text("message_type,campaign_id,touch_number\nt,c,1\n")
    (tmp_path / "sent.txt").write_text("# made up\n\n2026-09-01 t  a@x.example \n")
    (tmp_path / "replies.txt").write_text("")
    at, target = dt.datetime(2026, 9, 2, 7, 15), str(tmp_path / "raw")
    raw = RawInputs.from_source_files(spark, str(tmp_path), at, target)
    assert [(r.landed_at, r.slug, r.name, r.categories) for r in raw.listing_files.collect()] == [(at, "a", "two\nlines", ["x"])]
    assert [(r.email, r.app, r.source) for r in raw.mailbox_status_files.collect()] == [(" a@x.example", "A, Inc.", None)]
    assert [r.line for r in raw.send_lines.collect()] == ["# made up", "", "2026-09-01 t  a@x.example "] and raw.reply_lines.count() == 0
    assert sorted(r.file for r in spark.read.parquet(f"{target}/damaged_records").collect()) == ["merged.json", "verify-input.csv"]


@pytest.mark.parametrize("opening, closing", [("[", "]"), ("[\n", "\n]\n")])
def test_a_json_array_with_a_record_a_line_is_read_by_many_tasks(spark, tmp_path, opening, closing):
    records = [{"s": t, "tags": [t, None]} for t in ODD_TEXTS] + [{"s": "],", "tags": []}] + [{"s": str(k) * 50, "tags": None} for k in range(200)]
    text = opening + ",\n".join(json.dumps(r, ensure_ascii=False) for r in records) + closing
    (tmp_path / "lines.json").write_text(text, encoding="utf-8")
    schema = spark.createDataFrame([], "s string, tags array<string>").schema
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        read = read_json_records(spark, str(tmp_path / "lines.json"), schema)
        assert read.rdd.getNumPartitions() > 1
        assert sorted(map(repr, read.collect())) == sorted(repr(Row(**r)) for r in records)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("text", ['[{"s": "a"},\n{"s": "b"},\n', '[{"s": "a"}\n{"s": "b"}]', '[{"s": "a"},\n{"s": "b"]'])
def test_a_broken_array_of_lines_stops_the_job(spark, tmp_path, text):
    (tmp_path / "broken.json").write_text(text)
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        read_json_records(spark, str(tmp_path / "broken.json"), spark.createDataFrame([], "s string").schema).collect()


def test_records_that_share_or_span_lines_are_all_read(spark, tmp_path):
    (tmp_path / "mixed.json").write_text('[{"s": "a"}, {"s": "b"},\n{"s":\n"c"}, {"s": "d"}]')
    rows = read_json_records(spark, str(tmp_path / "mixed.json"), spark.createDataFrame([], "s string").schema).collect()
    assert sorted(r.s for r in rows) == ["a", "b", "c", "d"]
