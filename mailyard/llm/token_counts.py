"""Token counts kept in a cache by content.

The cache is a Parquet table of (version, digest, n_tokens): the digest of a tokenizer's
file, that of a text, and the count. Texts found there are not encoded again; of the
others each distinct text is encoded once and appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.storage import stored
from mailyard.llm.word_bpe import ids_by_row, split_words

CACHE_COLUMNS = "version string, digest binary, n_tokens bigint"


def _cached(spark: SparkSession, path: str, version: str) -> DataFrame:
    try:
        found = spark.read.schema(CACHE_COLUMNS).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], CACHE_COLUMNS)
    return found.where(F.col("version") == version).select("digest", "n_tokens")


def _encoded(texts: DataFrame, file: bytes, is_json: bool) -> DataFrame:
    """digest and n_tokens of each row of (digest, text)."""
    shared = texts.sparkSession.sparkContext.broadcast(file)

    def by_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared.value.decode()
        for rows in batches:
            sizes = pc.binary_length(ids_by_row(rows.column("words"), tokenizer)).to_numpy() // 4
            yield pa.RecordBatch.from_arrays([rows.column("digest"), pa.array(sizes, pa.int64())], names=["digest", "n_tokens"])

    def by_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for rows in batches:
            sizes = np.array([len(model.encode(t)) for t in rows.column("text").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("digest"), pa.array(sizes)], names=["digest", "n_tokens"])

    if is_json:
        return texts.select("digest", split_words(F.col("text"), file.decode()).alias("words")).mapInArrow(by_words, "digest binary, n_tokens bigint")
    return texts.select("digest", "text").mapInArrow(by_pieces, "digest binary, n_tokens bigint")


def token_counts(documents: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """One row per document: doc_id, n_bytes and n_tokens of its whole text.

    ``tokenizer_path`` names a byte-level tokenizer's .json file or a sentencepiece .model
    file. ``cache_path`` names the cache, which is made if nothing is there. Null texts
    count as empty ones. Content is normalised only so far, as any further change could
    change the count. Rows that repeat are each returned.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, "rb") as f:
        file = f.read()
    version = hashlib.sha256(file).hexdigest()
    content = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", content.alias("text"), F.unhex(F.sha2(content, 256)).alias("digest"))
    keyed = stored(texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "digests")

    # One row stands for each distinct text that the cache lacks; only its text is fetched.
    nowhere = F.lit(-(2**63))
    lacking = keyed.groupBy("digest").agg(F.min(F.coalesce("doc_id", nowhere)).alias("holder")).join(_cached(spark, cache_path, version), "digest", "left_anti")
    lacking = stored(lacking, "lacking").withColumnRenamed("digest", "sought")
    same = (F.coalesce("doc_id", nowhere) == F.col("holder")) & (F.col("digest") == F.col("sought"))
    found = _encoded(texts.join(lacking, same, "left_semi"), file, tokenizer_path.endswith(".json"))
    found.select(F.lit(version).alias("version"), "digest", "n_tokens").write.mode("append").parquet(cache_path)

    # Runs at the same time may have appended a text twice.
    counts = _cached(spark, cache_path, version).join(keyed.select("digest").distinct(), "digest", "left_semi").groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(stored(counts, "counts"), "digest").select("doc_id", "n_bytes", "n_tokens")
