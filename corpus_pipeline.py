"""From raw documents to token ids: five stages, each written before the next one reads it.

Every stage but the last returns documents with the columns it was given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.decontaminate import benchmark_matches
from mailyard.llm.near_dedup import near_duplicate_groups
from mailyard.llm.quality import quality_verdicts
from mailyard.llm.storage import stored
from mailyard.llm.suffix_dedup import without_repeats
from mailyard.llm.word_bpe import encode_texts, read_tokenizer

#: What the search for benchmark passages takes as a word: ASCII letters and digits, and all other characters.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Documents whose doc_id has a verdict to keep it; a null doc_id counts as one id."""
    good = verdicts.where("kept").select(F.col("doc_id").alias("good_id"))
    return docs.join(good, F.col("doc_id").eqNullSafe(F.col("good_id")), "left_semi")


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, which include null and empty texts."""
    return _kept(docs, quality_verdicts(docs))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    return _kept(docs, near_duplicate_groups(docs))


def repeated_passage_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; a document of which only white space is left goes."""
    cut = without_repeats(docs, whole_characters=True).withColumn("text", F.col("kept_text").cast("string"))
    left = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of the benchmark.

    Items of fewer words are left out: an answer such as "Yes." stands in any text.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = benchmark_matches(docs, items.where(F.regexp_count("text", F.lit(WORD)) >= 10))
    return found.where(F.size("hits") == 0).select(docs.columns)


def encoding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids in place of its text."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encode_texts(docs, tokenizer).withColumn("n_tokens", F.floor(F.octet_length("ids") / 4))


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("repeated passages", repeated_passage_stage),
    ("benchmark decontamination", decontamination_stage),
    ("token ids", encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of what all stages keep of the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
