"""Named jobs over a folder of corpus tables; each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.decontaminate import benchmark_matches
from mailyard.llm.fill_in_middle import fill_in_middle, restored
from mailyard.llm.language_id import predict_languages, train_language_filter
from mailyard.llm.near_dedup import near_duplicate_groups
from mailyard.llm.quality import quality_verdicts
from mailyard.llm.ranked_search import ranked_search
from mailyard.llm.sharding import shard_records
from mailyard.llm.suffix_dedup import without_repeats
from mailyard.llm.token_counts import token_counts
from mailyard.llm.url_filter import judge_urls
from mailyard.llm.word_bpe import decode_ids, encode_texts, read_tokenizer
from mailyard.session import fresh_folder

#: Hosts and paths that a crawl may or may not take; the longest that fits a URL decides.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats passages of 50 bytes or more from documents with smaller ids."""
    cut = without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words stand in ten-word passages of the benchmark, and in which items."""
    # Texts go to the search under their own name and don't come back.
    found = benchmark_matches(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"), width=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run.words)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 40 equal ones by its id, its place there, and its shard if there were 41."""
    documents = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    records = documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return shard_records(records, "doc_id", [1.0] * 40).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the text that they decode to, as digests."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = decode_ids(encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer), tokenizer)
    return encoded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of them; the others are marked as held out."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predicted = predict_languages(documents, train_language_filter(documents.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and whether it is over 512; the cache starts empty in a folder of this run."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(_table(spark, folder, "documents"), path, fresh_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike."""
    return near_duplicate_groups(_table(spark, folder, "documents"), width=4, threshold=80)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, word and line counts and whether the quality rules keep it."""
    return quality_verdicts(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "surprise"
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the rule that fits it best, and whether its URL is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules)


def closest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text that is read back from it."""
    made = fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
