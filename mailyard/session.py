"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "mailyard", shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, adaptive execution, no UI)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    # Adaptive execution coalesces small shuffle partitions towards the advisory
    # size, splits skewed join partitions, and turns joins whose measured side is
    # small into broadcasts; input splits stay near 256 MB.
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """The shared folder this session's jobs write intermediate tables under.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without one
    gets a fresh folder of its own, which is then also made its checkpoint folder.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that persist state")
    made = tempfile.mkdtemp(prefix="mailyard-")
    spark.sparkContext.setCheckpointDir(made)
    return _checkpoint_dir(spark) or made


#: Tables between the steps of a job are as large as its inputs, so they are packed tightly.
STORED_CODEC = "zstd"


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder and read back.

    A join can only split a busy key if the other side is not an aggregation in the same
    plan; storing that side first lets adaptive execution do it.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", STORED_CODEC).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; a table that can't be read is an error."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one job's tables."""
    return os.path.join(work_root(spark), "mailyard", f"{purpose}-{uuid.uuid4().hex[:12]}")
