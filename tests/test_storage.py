"""Test table storage, text file I/O, the database sink and the shared scratch folder."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from fundwatch.operators.gates import GateError, MissingColumnsError
from fundwatch.plans.quotes import parse_lines
from fundwatch.schemas import FUND_SNAPSHOTS, TableSpec
from fundwatch.sources import journal, scratch
from fundwatch.sources.inputs import conform_to_schema
from fundwatch.sources.tables import Table, unused_folders
from fundwatch.sources.text_files import (
    read_handoff,
    read_quote_lines,
    read_regulator_csv,
    write_handoff,
)
from tests.support.builders import STORED_AT, day, make_input_df, fund_row, quote_record
from tests.support.compare import collect_tuples

PRICES = TableSpec(
    "prices", {"day": "date", "price": "bigint"}, key=("day",), dated_by="day"
)


def make_prices_df(spark, price_by_day):
    rows = [(day(day_num), price, STORED_AT) for day_num, price in price_by_day.items()]
    return spark.createDataFrame(rows, "day date, price bigint, updated_at timestamp")


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "prices"), PRICES)
    table.replace(make_prices_df(spark, {1: 10, 40: 20}), progress=7)
    return table


def test_upsert_rewrites_only_affected_monthly_partitions_after_year_split(
    spark, table
):
    table.upsert(make_prices_df(spark, {40: 20}))
    before_df = table.read()
    table.upsert(make_prices_df(spark, {40: 21, 70: 30}))
    unchanged_files = set(before_df.inputFiles()) & set(table.read().inputFiles())
    assert unchanged_files and all("period=202501" in path for path in unchanged_files)
    assert collect_tuples(table.read(), "price") == [(10,), (21,), (30,)]
    assert collect_tuples(table.read_latest_period(), "price") == [(30,)]
    assert collect_tuples(before_df, "price") == [(10,), (20,)]
    assert table.progress == 7


def test_failed_write_or_audit_leaves_table_unchanged(spark, table):
    def fail_audit(candidate_df):
        raise GateError("price", {"rows": candidate_df.count()})

    with pytest.raises(GateError, match="rows=3"):
        table.upsert(make_prices_df(spark, {70: 30}), audit=fail_audit, progress=8)
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            make_prices_df(spark, {1: 11}).withColumn(
                "price", raise_error("disk full")
            ),
            progress=8,
        )
    assert (collect_tuples(table.read(), "price"), table.progress) == (
        [(10,), (20,)],
        7,
    )


def test_concurrent_write_conflict_fails_later_commit(spark, table):
    with pytest.raises(FileExistsError):
        table.replace(
            make_prices_df(spark, {1: 1}),
            audit=lambda _: table.replace(make_prices_df(spark, {1: 2})),
        )
    assert collect_tuples(table.read(), "price") == [(2,)]


def test_table_is_initialized_from_seed(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), PRICES, seed=lambda: make_prices_df(spark, {1: 10})
    )
    assert not table.exists
    table.append(make_prices_df(spark, {2: 11}))
    assert collect_tuples(Table(spark, str(tmp_path), PRICES).read(), "price") == [
        (10,),
        (11,),
    ]


def test_first_upsert_preserves_unaffected_seed_months(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        PRICES,
        seed=lambda: make_prices_df(spark, {1: 10, 40: 20, 41: 30}),
    )
    table.upsert(make_prices_df(spark, {40: 21}))
    assert collect_tuples(table.read(), "price") == [(10,), (21,), (30,)]


def test_historical_data_is_partitioned_by_year_and_accepts_upserts(spark, table):
    def list_partitions():
        return sorted(
            {int(path.split("period=")[1][:6]) for path in table.read().inputFiles()}
        )

    expected_prices = {1: 10, 40: 20}
    steps = [
        (
            {-1_000: 1, -600: 2, -200: 3, 41: 4},
            [202200, 202300, 202406, 202501, 202502],
        ),
        ({-600: 5}, [202200, 202305, 202406, 202501, 202502]),
        ({-500: 6, -200: 7, 1: 8}, [202200, 202300, 202305, 202406, 202501, 202502]),
        ({-600: 9, -500: 10}, [202200, 202305, 202308, 202406, 202501, 202502]),
    ]
    for changes, expected_partitions in steps:
        table.upsert(make_prices_df(spark, changes))
        expected_prices |= changes
        assert list_partitions() == expected_partitions
        assert collect_tuples(table.read()) == collect_tuples(
            make_prices_df(spark, expected_prices)
        )
        assert collect_tuples(table.read_latest_period(), "day") == [
            (day(40),),
            (day(41),),
        ]


def test_conform_to_schema_fills_optional_and_reports_missing_required_columns(spark):
    funds_df = make_input_df(
        spark, "fund_snapshots", [fund_row(1, 5)]
    ).withColumnRenamed("id_registro_fundo", "ID_Registro_Fundo")
    assert collect_tuples(
        conform_to_schema(funds_df.drop("situacao"), FUND_SNAPSHOTS),
        "id_registro_fundo",
        "situacao",
    ) == [(5, None)]
    with pytest.raises(
        MissingColumnsError,
        match="fund_snapshots lacks required columns: cnpj_fundo, gestor",
    ):
        conform_to_schema(funds_df.drop("gestor", "cnpj_fundo"), FUND_SNAPSHOTS)


def test_handoff_files_round_trip_edge_case_text(spark, tmp_path):
    texts = [
        "a\r\nb",
        "a\rb",
        "\n",
        " padded\t",
        '"',
        'say "a", b\\',
        "007",
        "N/A",
        "#",
        "ação",
        "x" * 2_000_000,
        None,
    ]
    folder = str(tmp_path / "csv")
    write_handoff(
        spark.createDataFrame(
            list(enumerate([*texts, ""])), "id int, text string"
        ).repartition(3),
        folder,
    )

    assert all(
        path.read_bytes().startswith(b"\xef\xbb\xbfid,text\n")
        for path in Path(folder).glob("*.csv")
    )
    assert collect_tuples(
        read_handoff(spark, folder, {"id": "int", "text": "string"})
    ) == list(enumerate([*texts, None]))
    with pytest.raises(MissingColumnsError, match="cnpj"):
        read_handoff(spark, folder, {"id": "int", "cnpj": "string"})


def test_handoff_file_is_readable_after_in_place_edit(spark, tmp_path):
    folder = tmp_path / "csv"
    write_handoff(
        spark.range(1).selectExpr("7 AS file_id", "'wrong' AS text"),
        str(folder),
        delivery="file_id",
    )
    (path,) = folder.rglob("*.csv")
    path.write_bytes(path.read_bytes().replace(b"wrong", b"right"))
    assert collect_tuples(read_handoff(spark, str(folder), {"text": "string"})) == [
        ("right",)
    ]


def test_regulator_files_are_parsed_as_latin_1_with_quoted_fields(spark, tmp_path):
    path = tmp_path / "cad_fi.csv"
    path.write_bytes(
        'CNPJ_FUNDO;DENOM_SOCIAL\r\n007;"AÇÃO; ""A""\nB"\r\nN/A;\r\n'.encode("latin-1")
    )
    csv_df = read_regulator_csv(
        spark, str(path), required=["cnpj_fundo"], missing_tokens=["N/A"]
    )
    assert [row[1:] for row in collect_tuples(csv_df.drop("source_file"))] == [
        ("007", 'AÇÃO; "A"\nB'),
        (None, None),
    ]
    assert collect_tuples(read_regulator_csv(spark, str(path)), "cnpj_fundo") == [
        ("007",),
        ("N/A",),
    ]
    with pytest.raises(MissingColumnsError, match="sit"):
        read_regulator_csv(spark, str(path), required=["sit"])


def test_quote_files_are_parsed_as_latin_1_fixed_width(spark, tmp_path):
    lines = [
        "00HEADER",
        quote_record("AAAA11", name="AÇÃO", close=12_345),
        quote_record("BBBB11", opening="12x"),
        quote_record("CCCC11", session="20240231"),
        "99TRAILER",
    ]
    (tmp_path / "quotes.txt").write_bytes("\r\n".join(lines).encode("latin-1"))
    parsed_df = parse_lines(read_quote_lines(spark, str(tmp_path)))
    assert collect_tuples(parsed_df, "ticker", "trade_date", "short_name", "close") == [
        ("AAAA11", day(2), "AÇÃO", Decimal("123.45")),
        ("CCCC11", None, "FII", Decimal(100)),
    ]


def test_scratch_files_are_written_to_configured_folder(spark):
    folder = scratch.get_shared_folder(spark).removeprefix("file:")
    assert all(
        folder in path for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_staging_context_cleans_up_only_its_own_files(spark):
    materialized_df = scratch.materialize(spark.range(2))
    with scratch.staging(spark.range(3)) as staged_df:
        files = [Path(path.removeprefix("file:")) for path in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert materialized_df.count() == 2


def test_materialize_and_cleanup_removes_intermediate_files(spark):
    scratch_root = Path(
        scratch.get_shared_folder(spark).removeprefix("file:"), "fundwatch"
    )
    existing_folders = set(scratch_root.glob("scratch-*"))
    result_df = scratch.materialize_and_cleanup(
        spark,
        lambda: scratch.materialize(
            scratch.materialize(spark.range(3)).filter("id > 0")
        ),
    )
    assert (
        result_df.count() == 2
        and len(set(scratch_root.glob("scratch-*")) - existing_folders) == 1
    )


def test_changed_keys_are_available_only_if_every_write_is_journaled(spark, table):
    def upsert_with_journal(price_by_day):
        journal.write_changed_keys(
            table, make_prices_df(spark, price_by_day).select("day")
        )
        table.upsert(
            make_prices_df(spark, price_by_day),
            progress=journal.build_next_marks(table),
        )

    table.advance({})
    upsert_with_journal({1: 11})
    upsert_with_journal({2: 12})
    assert collect_tuples(journal.read_changes_since(table, 2, {"day": "date"})) == [
        (day(1),),
        (day(2),),
    ]
    assert journal.read_changes_since(table, 1, {"day": "date"}) is None
    table.upsert(make_prices_df(spark, {3: 13}))
    upsert_with_journal({4: 14})
    assert journal.read_changes_since(table, 4, {"day": "date"}) is None
    assert collect_tuples(journal.read_changes_since(table, 5, {"day": "date"})) == [
        (day(4),)
    ]


def test_cluster_without_shared_default_file_system_requires_checkpoint_dir(spark):
    fake_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, _jsc=spark._jsc
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(
            SimpleNamespace(
                sparkContext=fake_context, conf={}, _jsc=spark._jsc, _jvm=spark._jvm
            )
        )


def test_unused_folders_excludes_folders_referenced_by_retained_versions(
    spark, table, tmp_path
):
    original_file = table.read().inputFiles()[0]
    table.replace(make_prices_df(spark, {1: 11}))
    assert unused_folders(spark, str(tmp_path), keep_versions=2).isEmpty()
    [(name, folder)] = unused_folders(spark, str(tmp_path), keep_versions=1).collect()
    assert name == "prices" and folder in original_file and Path(folder).exists()
