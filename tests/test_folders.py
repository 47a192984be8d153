"""Tests that partitioned tables have the same contents after an initial write and an overwrite."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import market
from tests.compare import assert_tables_equal
from wickline.schemas import RAW_FIELDS
from wickline.sources.folders import overwrite_partitions


def test_initial_write_uses_arrow_with_spark_compatible_partition_paths(
    spark, workspace, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    symbols = "AAA", "007", "", *market.SPECIAL_CHAR_SYMBOLS
    candles = [
        candle
        for symbol in symbols
        for candle in market.make_candles([1 / 3, None, 2.0, 3.0, 4.0], symbol)
    ]
    bars_df = market.table(spark, "candles", candles).select(*RAW_FIELDS)
    workspace.bars.replace(bars_df)
    files = list(Path(workspace.bars.path).glob("*/*/*"))
    assert len(files) == len(set(symbols))
    assert all("arrow" in pq.read_metadata(file).created_by for file in files)
    assert_tables_equal(workspace.bars.read(), bars_df)
    workspace.bars.replace(bars_df)
    assert_tables_equal(workspace.bars.read(), bars_df)


@pytest.mark.parametrize(
    ("file_format", "values"),
    [
        ("text", "concat('é', id) AS line"),
        ("json", "struct(id / 3 AS share, int(NULL) AS none) AS a, int(NULL) AS b"),
    ],
)
def test_initial_write_and_overwrite_produce_identical_text_files(
    spark, tmp_path, file_format, values
):
    df = spark.sql(f"SELECT string(id DIV 2) AS name, {values} FROM range(0, 6, 1, 1)")
    contents = []
    for _ in range(2):
        overwrite_partitions(df, str(tmp_path / "table"), ["name"], file_format)
        contents.append(
            sorted(
                (file.parent.name, file.read_bytes())
                for file in tmp_path.glob("table/*/part-*")
            )
        )
    assert len(contents[0]) == 3 and contents[0] == contents[1]


def test_unsorted_input_raises_instead_of_losing_rows(spark, tmp_path):
    df = spark.sql("SELECT string(id % 2) AS name, id FROM range(0, 3, 1, 1)")
    with pytest.raises(Exception, match="sorted by name"):
        overwrite_partitions(df, str(tmp_path / "table"), ["name"], "parquet")
    assert not (tmp_path / "table").exists()
