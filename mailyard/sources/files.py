"""Text sources and sinks: JSON listings, CSV exports and lookups, and line logs.

The readers take explicit schemas and never infer; staging then casts. The CSV
writer produces files that spreadsheet and dashboard tools read as they are.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Stands for an absent CSV value while reading, so that an empty text in quotes stays one.
_ABSENT = "\x00"


def _record_lines(spark: SparkSession, path: str) -> DataFrame | None:
    """The records of a JSON array as ``record``, or None unless each has a line of its own.

    Such a file can be read by many tasks. Brackets may stand on lines of their own.
    """
    part = lambda group: F.regexp_extract("value", r"(?s)^\s*(\[?)\s*(.*?)\s*([,\]]?)\s*$", group)
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(path).filter(F.trim("value") != "")
    lines = lines.select(part(1).alias("opens"), part(2).alias("record"), part(3).alias("ends"), F.col("_metadata.file_path").alias("file"), place.alias("place"))
    is_record = F.col("record") != ""
    whole = F.col("record").startswith("{") & (F.json_array_length(F.concat(F.lit("["), "record", F.lit("]"))) == 1)
    files = lines.groupBy("file").agg(
        F.min(~is_record | F.coalesce(whole, F.lit(False))).alias("whole"),
        (F.min_by("opens", "place") == "[").alias("opened"),
        (F.max_by("ends", "place") == "]").alias("closed"),
        F.count_if(F.col("opens") == "[").alias("opening"),
        F.count_if(F.col("ends") == "]").alias("closing"),
        F.count_if(F.col("ends") == ",").alias("commas"),
        F.count_if(is_record & (F.col("ends") == ",")).alias("commas_after_records"),
        F.count_if(is_record).alias("records"),
    )
    well_formed = F.expr("whole and opened and closed and opening = 1 and closing = 1 and commas = commas_after_records and commas = greatest(records - 1, 0)")
    found = files.agg(F.count("*").alias("files"), F.count_if(well_formed).alias("good")).first()
    return lines.filter(is_record).select("record") if found.files and found.files == found.good else None


def read_json_records(spark: SparkSession, path: str, schema: T.StructType, damaged: str | None = None) -> DataFrame:
    """A JSON file holding one top-level array of records, nested lists kept.

    Lists are read as text first, so that one of the wrong kind costs its own field and not
    the file. With ``damaged`` a column of that name has the whole record where this
    happened, else null. A file that isn't an array of objects stops the job. Many tasks share a
    file with one record on each line; any other layout is read by one task.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    lines = _record_lines(spark, path)
    if lines is None:
        raw = spark.read.schema(text).option("multiLine", True).option("mode", "FAILFAST").json(path)
    else:
        raw = lines.select(F.from_json("record", text, {"mode": "FAILFAST"}).alias("r")).select("r.*")
    parsed = {f.name: F.col(f.name) if f.dataType == T.StringType() else F.from_json(f.name, f.dataType.simpleString()) for f in schema}
    columns = [c.alias(name) for name, c in parsed.items()]
    if damaged:
        lost = [F.col(name).isNotNull() & c.isNull() for name, c in parsed.items()]
        columns.append(F.when(reduce(or_, lost), F.to_json(F.struct("*"))).alias(damaged))
    return raw.select(*columns)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, damaged: str | None = None) -> DataFrame:
    """A CSV file with a header row; quotes inside values are doubled, and values may hold line breaks.

    An absent value is null and a pair of quotes an empty text. With ``damaged`` a column of
    that name has the text of each record that has too few or too many values, or one of the
    wrong type, else null. A header with other names stops the job. One task reads a whole file.
    """
    options = {"header": True, "enforceSchema": False, "multiLine": True, "escape": '"', "nullValue": _ABSENT}
    if damaged:
        schema = T.StructType([*schema, T.StructField(damaged, T.StringType())])
        options["columnNameOfCorruptRecord"] = damaged
    return spark.read.schema(schema).options(**options).csv(path)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text log as one ``line`` column, whitespace and comment lines included."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _plain_decimal_text(c: str):
    """A double as plain decimal text (``0.0005``, never ``5.0E-4``); null stays null."""
    size = F.abs(c)
    long = F.when(size.between(1e-20, 1e-3), F.format_string("%.37f", F.col(c))).when(size.between(1e7, 1e28), F.format_string("%.10f", F.col(c)))
    shown = F.coalesce(long, F.col(c).cast("string"))
    return F.when(shown.contains("E"), shown).otherwise(F.regexp_replace(shown, r"\.?0+$", ""))


def export_csv(
    df: DataFrame,
    path: str,
    order_by: list[str],
    columns: list[str] | None = None,
    single_file: bool = False,
) -> None:
    """Write ``df`` sorted as CSV with a header; one file only when ``single_file``.

    The sort is a range-partitioned global sort, so part files read in name order
    give the rows in order without funnelling them through one task.
    """
    if columns is not None:
        df = df.select(*columns)
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    out = df.orderBy(*order_by).select(
        *[_plain_decimal_text(c).alias(c) if c in doubles else F.col(c) for c in df.columns]
    )
    if single_file:
        out = out.coalesce(1)
    # Without these two options the writer strips blanks around text.
    writer = out.write.mode("overwrite").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.option("header", True).option("quote", '"').option("escape", '"').csv(path)
