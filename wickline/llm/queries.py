"""Predefined corpus queries. Each takes a Spark session and a data directory and runs over a full table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.bpe import Tokenizer
from wickline.llm.html_text import extract_main_text
from wickline.llm.jaccard import JaccardJoin
from wickline.llm.language import LanguageModel
from wickline.llm.mixing import mix_sources
from wickline.llm.repeats import remove_duplicate_spans
from wickline.llm.sharding import assign_shards, make_uniform_layout, shard_for_key
from wickline.llm.top_k import ImpactIndex, to_fixed_point
from wickline.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel

N_SHARDS = 40


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the byte-level BPE tokenizer with 50,000 merges from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    return Tokenizer.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    )


def is_held_out() -> Column:
    """Flag the 25% of documents that are held out for evaluation and never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at Jaccard similarity >= 0.8."""
    return JaccardJoin.of(read_corpus(spark, data_dir)).groups()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by fixed-point inner product for each vector whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", to_fixed_point("embedding").alias("vector")
    )
    return ImpactIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its number of single-language spans."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", is_held_out())
    docs = docs.withColumn(
        "found", LanguageModel.fit(docs.filter("NOT held_out")).identify("text")
    )
    prediction_exprs = (
        "found.lang AS lang_pred",
        "found.score",
        "size(found.spans) AS n_spans",
    )
    return docs.selectExpr("doc_id", "held_out", *prediction_exprs)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus at the same size with near-uniform source weights, up to two epochs and one row per draw."""
    sampled_df = mix_sources(read_corpus(spark, data_dir))
    return sampled_df.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "block", "turn"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized_df = read_corpus(spark, data_dir).select(
        "doc_id", load_default_tokenizer().round_trip("text").alias("coded")
    )
    return tokenized_df.selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "sha2(array_join(CAST(coded.ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it reaches the rejection threshold."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", is_held_out())
    model = ToxicityModel.from_labels(
        docs.filter("NOT held_out"), read_corpus(spark, data_dir, "labels")
    )
    scored_df = docs.select("doc_id", "held_out", model.score("text").alias("score"))
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages that occur in an earlier document, and hash the rest."""
    deduplicated_df = remove_duplicate_spans(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    # The pattern skips single spaces, which make up nearly all of the whitespace.
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot in a 40-shard layout, and its shard after one more is added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_corpus(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = assign_shards(docs, make_uniform_layout(N_SHARDS))
    return sharded_df.withColumn(
        "grown_shard", shard_for_key("doc_id", make_uniform_layout(N_SHARDS + 1))
    )
