"""Raw inputs of the warehouse, read with fixed schemas (never inferred).

The inputs are landed copies of the listing file and the mailbox status export,
the send and inbox logs kept as text lines, and two hand-kept lookups. Each lives
at ``<root>/<name>.parquet`` (a file or a folder of parts).
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailyard.functions.columns import wall_clock
from mailyard.session import fresh_folder, stored_once
from mailyard.sources.copies import land_new_copies
from mailyard.sources.files import read_csv_table, read_json_records, read_log_lines

S = T.StringType()
TS = T.TimestampNTZType()

LISTING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("landed_at", TS),
        T.StructField("slug", S),
        T.StructField("name", S),
        T.StructField("developer", S),
        T.StructField("url", S),
        T.StructField("website", S),
        T.StructField("rating", S),
        T.StructField("reviews", S),
        T.StructField("price", S),
        T.StructField("launched", S),
        T.StructField("cust_data", S),
        T.StructField("store_data", S),
        T.StructField("pcd", S),
        T.StructField("categories", T.ArrayType(S)),
        T.StructField("ai", S),
        T.StructField("pre", S),
        T.StructField("tier", S),
        T.StructField("contact_email", S),
        T.StructField("email_confidence", S),
        T.StructField("email_source", S),
        T.StructField("verify_result", S),
        T.StructField("verify_quality", S),
        T.StructField("verify_date", S),
    ]
)

MAILBOX_STATUS_FILES_SCHEMA = T.StructType(
    [
        T.StructField("landed_at", TS),
        T.StructField("email", S),
        T.StructField("priority", S),
        T.StructField("status", S),
        T.StructField("slug", S),
        T.StructField("app", S),
        T.StructField("source", S),
    ]
)

LOG_LINES_SCHEMA = T.StructType([T.StructField("line", S), T.StructField("landed_at", TS)])

CAMPAIGNS_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", S),
        T.StructField("campaign_name", S),
        T.StructField("variant", S),
        T.StructField("call_to_action", S),
        T.StructField("touches", T.IntegerType()),
        T.StructField("first_sent_on", T.DateType()),
        T.StructField("description", S),
    ]
)

MESSAGE_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("message_type", S),
        T.StructField("campaign_id", S),
        T.StructField("touch_number", T.IntegerType()),
    ]
)

RAW_SCHEMAS = {
    "listing_files": LISTING_FILES_SCHEMA,
    "mailbox_status_files": MAILBOX_STATUS_FILES_SCHEMA,
    "send_lines": LOG_LINES_SCHEMA,
    "reply_lines": LOG_LINES_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
    "message_types": MESSAGE_TYPES_SCHEMA,
}


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table with its fixed schema; columns come out in schema order."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(os.path.join(root, f"{name}.parquet"))


def input_state(spark: SparkSession, root: str) -> str:
    """A digest of the raw inputs' file names, sizes and times of change; their content is not read."""
    paths = [os.path.join(root, f"{name}.parquet") for name in RAW_SCHEMAS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    one = F.xxhash64("path", "length", "modificationTime")
    return str(files.agg(F.count("*"), F.sum(one.cast("decimal(38,0)"))).first())


#: The files as their tools write them, and the raw table that each becomes.
SOURCE_FILES = {
    "merged.json": ("listing_files", read_json_records),
    "verify-input.csv": ("mailbox_status_files", read_csv_table),
    "campaigns.csv": ("campaigns", read_csv_table),
    "message_types.csv": ("message_types", read_csv_table),
}
LOG_FILES = {"sent.txt": "send_lines", "replies.txt": "reply_lines"}


def land_source_files(spark: SparkSession, folder: str, landed_at: dt.datetime, target: str) -> None:
    """Turn one set of source files into raw tables under ``target``, all landed at ``landed_at``.

    Listings come as a JSON array, the mailbox status export and both lookups as CSV with a
    header, the two logs as text. Each file is parsed once; later jobs read Parquet, which
    splits. Records that don't fit their declared schema stay out of the tables and are kept
    in ``damaged_records`` (file, record).
    """
    def land(df: DataFrame, name: str) -> None:
        known = RAW_SCHEMAS[name].fieldNames()
        df = df.withColumn("landed_at", wall_clock(landed_at)) if "landed_at" in known else df
        df.select(known).write.parquet(os.path.join(target, f"{name}.parquet"))

    damaged = []
    for file, (name, read) in SOURCE_FILES.items():
        fields = T.StructType([f for f in RAW_SCHEMAS[name] if f.name != "landed_at"])
        read_once = stored_once(read(spark, os.path.join(folder, file), fields, "damaged record"), f"read-{name}")
        land(read_once.where("`damaged record` is null"), name)
        damaged.append(read_once.where("`damaged record` is not null").select(F.lit(file).alias("file"), F.col("damaged record").alias("record")))
    for file, name in LOG_FILES.items():
        land(read_log_lines(spark, os.path.join(folder, file)), name)
    reduce(DataFrame.unionByName, damaged).write.parquet(os.path.join(target, "damaged_records"))


@dataclass(frozen=True)
class RawInputs:
    """The six raw inputs of one build, as lazy DataFrames."""

    listing_files: DataFrame
    mailbox_status_files: DataFrame
    send_lines: DataFrame
    reply_lines: DataFrame
    campaigns: DataFrame
    message_types: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "RawInputs":
        return cls(**{name: read_raw(spark, root, name) for name in RAW_SCHEMAS})

    @classmethod
    def from_source_files(cls, spark: SparkSession, folder: str, landed_at, target: str | None = None) -> "RawInputs":
        """The inputs of a first build: the source files landed under ``target``, a fresh folder by default."""
        target = target or fresh_folder(spark, "source-files")
        land_source_files(spark, folder, landed_at, target)
        return cls.from_folder(spark, target)

    def landed_under(self, folder: str) -> "RawInputs":
        """The inputs with both copied files landed under ``folder`` by day and read from there; only new copies are written."""
        names = ("listing_files", "mailbox_status_files")
        return replace(self, **{name: land_new_copies(getattr(self, name), os.path.join(folder, name)) for name in names})

    def as_of(self, moment) -> "RawInputs":
        """Only what had landed by ``moment``; the lookups stay whole."""
        names = ("listing_files", "mailbox_status_files", "send_lines", "reply_lines")
        return replace(self, **{name: getattr(self, name).filter(F.col("landed_at") <= wall_clock(moment)) for name in names})
