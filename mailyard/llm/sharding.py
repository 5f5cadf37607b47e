"""Sharding by rendezvous hashing.

Every record scores every shard with a hash of its key and the shard's number, scaled by
the shard's weight, and goes to the one with the highest score. A new shard only takes
the records that score it highest, so no record moves between older shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from mailyard.llm.storage import stored

SLOT_BUCKETS = 1024


def rendezvous_shard(key: str, weights: Sequence[float]) -> Column:
    """The number of the shard that wins the row with this key; a null key is a key like any other.

    Shards win rows in proportion to their weights; those of weight 0 win none.
    """
    live = [(i, float(w)) for i, w in enumerate(weights) if w > 0]
    if not live:
        raise ValueError("at least one shard needs a weight above 0")
    shards = F.array(*(F.struct(F.lit(i).alias("shard"), F.lit(w).alias("weight")) for i, w in live))

    def score(s: Column) -> Column:
        # Uniform over (0, 1): the upper 53 bits of the hash and a half.
        uniform = (F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("")), F.col(key).isNull(), s.shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-s.weight / F.ln(uniform)).alias("score"), s.shard.alias("shard"))

    return F.array_max(F.transform(shards, score)).shard


def number_slots(rows: DataFrame, shard: str, key: str) -> DataFrame:
    """``rows`` with ``slot``, which counts each shard's rows from 0 without gaps.

    A shard's rows fall into ``SLOT_BUCKETS`` parts by their key. Each part is numbered by
    itself and starts where the ones before it end, so no task orders a whole shard. Rows
    that repeat a key each get a slot.
    """
    bucketed = rows.withColumn("part of shard", F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("slot")), F.lit(SLOT_BUCKETS)).cast("int"))
    counts = bucketed.groupBy(F.col(shard).alias("shard of part"), F.col("part of shard").alias("number of part")).agg(F.count("*").alias("n"))
    before = W.partitionBy("shard of part").orderBy("number of part").rowsBetween(W.unboundedPreceding, -1)
    starts = stored(counts.withColumn("first slot of part", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"), "slot-starts")
    place = F.row_number().over(W.partitionBy(shard, "part of shard").orderBy(key)) - 1
    joined = bucketed.withColumn("place in part", place).join(starts, (F.col(shard) == F.col("shard of part")) & (F.col("part of shard") == F.col("number of part")))
    return joined.withColumn("slot", F.col("first slot of part") + F.col("place in part")).drop("part of shard", "shard of part", "number of part", "first slot of part", "place in part")


def shard_records(records: DataFrame, key: str, weights: Sequence[float], grown_weight: float = 1.0) -> DataFrame:
    """``records`` with shard, slot, and grown_shard: the shard after one of ``grown_weight`` is added."""
    placed = records.withColumns({"shard": rendezvous_shard(key, weights), "grown_shard": rendezvous_shard(key, [*weights, grown_weight])})
    return number_slots(placed, "shard", key)


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """One folder of Parquet files for each shard; a large shard is written by many tasks."""
    piece = F.floor(F.col("slot") / rows_per_file)
    sharded.withColumn("piece", piece).repartition("shard", "piece").drop("piece").write.partitionBy("shard").parquet(path)
