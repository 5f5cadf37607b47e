"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import re

import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame

from mailyard.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    This cuts lineage: a lost executor costs a re-read, and a join with the result
    can be split by adaptive execution, which it can't inside an aggregation.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_table(path: str) -> ds.Dataset:
    """A Parquet table in the shared folder, for code inside a task that reads it piece by piece."""
    address = re.sub("^s3[an]:", "s3:", re.sub("^file:/*", "/", path))
    system, inner = fs.FileSystem.from_uri(address)
    return ds.dataset(inner, filesystem=system, format="parquet")
