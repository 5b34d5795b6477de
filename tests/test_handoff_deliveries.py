"""Test that CSV handoffs with numeric delivery IDs scale with row count and match Spark's writer byte for byte."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from fundwatch.sources import text_files
from fundwatch.sources.task_files import write_lines
from fundwatch.sources.text_files import read_handoff, write_handoff
from tests.support.builders import STORED_AT, day
from tests.support.compare import collect_tuples


def read_delivery_files(folder):
    return sorted((path.parent.name, path.read_bytes()) for path in folder.glob("*/*"))


def test_writing_many_deliveries_bypasses_commit_protocol(spark, configured, tmp_path):
    # This class is abstract, so any write that goes through a committer fails.
    configured(
        {
            "spark.sql.sources.commitProtocolClass": "org.apache.spark.internal.io.FileCommitProtocol"
        }
    )
    write_handoff(
        spark.range(600).selectExpr("id", "id % 200 AS file_id"),
        str(tmp_path / "csv"),
        "file_id",
    )
    assert len(read_delivery_files(tmp_path / "csv")) == 200
    assert [path.name for path in tmp_path.iterdir()] == ["csv"]
    assert collect_tuples(
        spark.read.csv(str(tmp_path / "csv"), "id long, file_id long", header=True),
        "id",
        "delivery",
    ) == [(row_id, row_id % 200) for (row_id,) in collect_tuples(spark.range(600))]


@pytest.mark.parametrize("null_as", ["", "N/A"])
def test_numeric_and_string_delivery_ids_produce_identical_bytes(
    spark, tmp_path, null_as
):
    texts = [
        "ação",
        " padded ",
        'a "b", c',
        "two\nlines",
        "cr\r\n",
        "back\\slash",
        "#hash",
        "N/A",
        "",
        None,
    ]
    values = [
        (text, n or None, Decimal("1.50"), 1e-7, day(n), STORED_AT, True, text)
        for n, text in enumerate(texts)
    ]
    schema = "a string, file_id long, b decimal(20,2), `c.d` double, e date, f timestamp, g boolean, `h,i` string"
    df = spark.createDataFrame(values, schema)
    write_handoff(df, str(tmp_path / "numbered"), "file_id", null_as)
    write_handoff(
        df.withColumn("file_id", expr("string(file_id)")),
        str(tmp_path / "named"),
        "file_id",
        null_as,
    )
    assert len(read_delivery_files(tmp_path / "named")) == len(texts)
    assert read_delivery_files(tmp_path / "numbered") == read_delivery_files(
        tmp_path / "named"
    )


def test_splits_large_delivery_and_rejects_existing_output_path(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "HANDOFF_ROWS_PER_FILE", 4)
    df = spark.range(9).withColumn("file_id", lit(7))
    folder = tmp_path / "two words"
    write_handoff(df, str(folder), "file_id")
    with pytest.raises(Exception, match="already exists"):
        write_handoff(df, str(folder), "file_id")
    assert sorted(
        content.count(b"\n") for _, content in read_delivery_files(folder)
    ) == [2, 5, 5]
    assert collect_tuples(
        read_handoff(spark, str(folder), {"id": "bigint"})
    ) == collect_tuples(df, "id")


def test_failed_write_leaves_no_output_directory(spark, tmp_path):
    df = spark.range(3).selectExpr(
        "id AS file_id", "string(assert_true(id < 2, 'lost')) AS text"
    )
    with pytest.raises(Exception, match="lost"):
        write_handoff(df, str(tmp_path / "csv"), "file_id")
    assert not (tmp_path / "csv").exists()


def test_retried_task_overwrites_its_own_files(spark, tmp_path):
    lines_df = spark.range(0, 2, numPartitions=1).selectExpr(
        "string(id) AS folder", "'row' AS line"
    )
    for _ in range(2):
        write_lines(lines_df, f"file:{tmp_path}", ".csv", "head", 10)
    assert read_delivery_files(tmp_path) == [
        ("0", b"head\nrow\n"),
        ("1", b"head\nrow\n"),
    ]
