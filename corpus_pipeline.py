"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
return the ``documents`` columns and drop any extra input columns. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.frames import checkpoint_to_storage
from wickline.llm.jaccard import drop_near_duplicates
from wickline.llm.mixing import mix_sources
from wickline.llm.queries import load_default_tokenizer, read_corpus
from wickline.llm.repeats import remove_duplicate_spans
from wickline.llm.toxicity import ToxicityModel, drop_toxic

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    Null and empty texts are retained. Duplicate rows get the same prediction.
    """
    model = ToxicityModel.from_labels(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    )
    return drop_toxic(docs.select(DOCUMENT_COLUMNS), model)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ``doc_id`` in each group.

    Rows with blank text or a null ``doc_id`` are retained.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that occur in an earlier document, and recompute ``n_chars`` for modified rows.

    Documents whose words are all removed are dropped. Null and blank texts are retained, and null IDs are ordered last.
    """
    deduped_df = remove_duplicate_spans(docs.select(DOCUMENT_COLUMNS)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduped_df.withColumn(
        "n_chars", F.expr("if(n_removed = 0, n_chars, length(text))")
    ).select(DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources at the same total size by downsampling large ones and upsampling small ones (up to 2x).

    Null is treated as a separate source, blank text counts as one token, and rows sharing an ID are sampled together.
    """
    return mix_sources(docs.select(DOCUMENT_COLUMNS)).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null and empty texts produce no tokens."""
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        load_default_tokenizer().encode("text").alias("token_ids"),
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to shared storage as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
