"""Synthetic corpus generators and reference implementations for testing the operators."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def generate_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu te ra so vi"
) -> str:
    """Generate synthetic text of letter-only words built from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> list[str]:
    rng, result = random.Random(seed), list(words)
    for _ in range(n_edits):
        result[rng.randrange(len(result))] = f"edit{rng.randrange(3)}"
    return result


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = reference_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def run_corpus_sql(data_dir: Path, query: str) -> pa.Table:
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'")
    return pa.table(connection.sql(query))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
