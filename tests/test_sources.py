"""Tests for tables, CSV, databases and settings. Edge-case values and malformed files are synthetic."""

import csv
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetspark.config import DEFAULT_SETTINGS, load_settings
from fleetspark.operators.lineage import materialize, temporary_steps
from fleetspark.operators.parallel import run_concurrently
from fleetspark.session import get_shared_dir
from fleetspark.sources.csv import CsvSnapshot, read_exports, cast_to_schema
from fleetspark.sources.layouts import by_hash
from fleetspark.sources.loading import append_new_keys
from fleetspark.sources.tables import Table

EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "cr\ronly",
    " padded\t",
    "nan",
]
EDGE_CASE_STRINGS += [
    "é 🛵",
    "#note",
    "\ufeffmark",
    "nul\x00byte",
    "x" * 70_000,
    '""',
    "\nleading",
    "trailing\n",
]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_overwriting_table_from_itself_preserves_earlier_snapshot(spark, table):
    assert not table.exists()
    table.append(pairs(spark, ("a", 1)))
    snapshot_df = table.read()
    table.append(pairs(spark, ("b", 2)).withColumn("extra", F.lit(True)))
    table.replace(table.read().withColumn("value", F.col("value") * 10))
    assert collect_sorted_rows(table.read()) == [("a", 10, None), ("b", 20, True)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]


@pytest.mark.parametrize(
    "write", [Table.replace, Table.append, partial(Table.upsert, keys=["id"])]
)
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(spark.range(3))
    failing_df = spark.range(0, 100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        write(table, failing_df)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path):
    create_initial_df = partial(pairs, spark, ("a", 1), ("a", 2), (None, 3), ("z", 0))
    table = Table(spark, str(tmp_path), create_initial_df, by_hash("key"))
    table.upsert(pairs(spark, ("a", 4), ("b", 5)), ["key"], label=0)
    table.upsert(pairs(spark, ("b", 6), ("b", 7), (None, 8)), ["key"], label=1)
    expected = [("a", 4), ("b", 6), ("b", 7), ("z", 0), (None, 8)]
    assert collect_sorted_rows(table.read()) == expected

    active_dirs = table.folders_in_use()
    table.upsert(pairs(spark), ["key"], label=2)
    assert (
        collect_sorted_rows(table.read()),
        table.folders_in_use(),
        table.label(),
    ) == (expected, active_dirs, 2)


def test_small_upsert_reads_and_rewrites_only_affected_partition(spark, tmp_path):
    Table(spark, str(tmp_path), layout="id % 5").replace(
        spark.range(50).withColumn("new", F.lit(False))
    )
    table = Table(spark, str(tmp_path))
    updates_df = spark.range(7, 8).withColumn("new", F.lit(True))
    files_before = set(table.read().inputFiles())
    assert table.read_around(updates_df).count() == 10
    table.upsert(updates_df, ["id"])
    assert [
        "_partition=2" in file for file in files_before ^ set(table.read().inputFiles())
    ] == [True, True]
    assert collect_sorted_rows(table.read()) == sorted(
        ((key, key == 7) for key in range(50)), key=repr
    )


def test_append_new_keys_aligns_schema_and_is_idempotent(spark, table):
    table.replace(pairs(spark, ("A", 1), (None, 2)))
    batch_df = spark.createDataFrame(
        [(" a ", 1), ("", 2), ("b", 4), ("B", 3)], "key string, place int"
    )
    assert collect_sorted_rows(
        append_new_keys(table, batch_df, ["key"], ["place"])
    ) == [("B", None)]
    assert (
        collect_sorted_rows(append_new_keys(table, batch_df, ["key"], ["place"])) == []
    )
    assert table.read().columns == ["key", "value"]


def test_stored_keys_are_renormalized_only_after_external_write(
    spark, table, monkeypatch
):
    def append_keys(*keys):
        return collect_sorted_rows(
            append_new_keys(
                table, pairs(spark, *((key, 1) for key in keys)), ["key"], ["value"]
            )
        )

    append_keys("a")
    with monkeypatch.context() as patch:
        patch.setattr(Table, "replace", None)
        assert append_keys("A", "b") == [("b", 1)]
    table.replace(pairs(spark, ("b", 2), ("C", 2)))
    assert append_keys("a", "b", "c") == [("a", 1)]


def test_csv_snapshot_round_trips_edge_case_strings(spark, tmp_path):
    snapshot = CsvSnapshot(spark, str(tmp_path))
    snapshot.write(spark.range(5))
    df = spark.createDataFrame(
        [(text, i, text) for i, text in enumerate(EDGE_CASE_STRINGS)],
        "a string, n int, z string",
    )
    snapshot.write(df)
    assert collect_sorted_rows(snapshot.read(df.schema)) == collect_sorted_rows(df)


def test_csv_snapshot_formats_values_for_spreadsheets(spark, tmp_path):
    schema = "night timestamp_ntz, noon timestamp_ntz, price decimal(15,2), blank string, nan double, list array<int>"
    row = (
        datetime(2025, 1, 2, 0, 0, 0, 5),
        datetime(2025, 1, 2, 12, 0, 1, 9),
        Decimal(5),
        "\u00a0",
        float("nan"),
        [1],
    )
    output_dir = CsvSnapshot(spark, str(tmp_path)).write(
        spark.createDataFrame([row], schema).coalesce(1)
    )
    (file,) = Path(output_dir).glob("*.csv")
    values = list(csv.reader(file.read_text().splitlines()))[1]
    assert values == ["2025-01-02", "2025-01-02 12:00:01", "5.00", "", "", "[1]"]


def test_unparseable_values_become_null_without_dropping_row(spark):
    raw_df = spark.createDataFrame(
        [("soon", "3/4/2025", "x")], "time string, day string, count string"
    )
    schema = StructType.fromDDL(
        "time timestamp_ntz, day date, count int, absent string"
    )
    assert collect_sorted_rows(cast_to_schema(raw_df, schema)) == [
        (None, date(2025, 4, 3), None, None)
    ]


def test_read_exports_unions_by_name_and_reports_malformed_files(spark, tmp_path):
    def write_csv(name, rows, **options):
        with open(
            tmp_path / name, "w", newline="", encoding=options.pop("encoding", "utf-8")
        ) as file:
            csv.writer(file, **options).writerows(rows)

    write_csv(
        "a [1] 100%.csv",
        [("sku", "No. 1"), *((text, "1") for text in EDGE_CASE_STRINGS)],
        lineterminator="\n",
    )
    write_csv(
        "b.CSV",
        [("extra", "sku"), ("007", "windows"), ("", "again")],
        encoding="utf-8-sig",
    )
    write_csv(
        "c.csv", [("two\nlines", "sku"), ("x", "tall header")], lineterminator="\n"
    )
    write_csv("header only.csv", [("sku",)])
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "binary.csv").write_bytes(b"PK\x03\x04\xff\xfe\x00")
    (tmp_path / "notes.txt").write_text("not an export")

    exports = read_exports(spark, str(tmp_path), "row_id")
    rows = exports.rows.orderBy("row_id").collect()
    assert [row.sku for row in rows] == [
        *EDGE_CASE_STRINGS,
        "windows",
        "again",
        "tall header",
    ]
    assert [row.extra for row in rows[-3:]] == ["007", None, None]
    assert set(exports.rows.columns) == {
        "row_id",
        "sku",
        "No. 1",
        "extra",
        "two\nlines",
    }
    assert {Path(file).name for file in exports.skipped} == {"empty.csv", "binary.csv"}


def test_read_exports_raises_on_unterminated_header_quote(spark, tmp_path):
    (tmp_path / "open.csv").write_text('sku,"name\n' + "T-1,tire\n" * 1500)
    with pytest.raises(ValueError, match="does not end"):
        read_exports(spark, str(tmp_path))


def test_read_exports_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_exports(spark, str(tmp_path))


def test_intermediate_tables_are_written_to_shared_directory(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_job_cleans_up_only_its_own_intermediate_tables(spark):
    def materialize_step():
        return Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))

    existing_file = materialize_step()
    with temporary_steps():
        job_files = [
            materialize_step(),
            *run_concurrently(spark, materialize_step, materialize_step),
        ]
        assert all(file.exists() for file in job_files)
    assert existing_file.exists() and not any(file.exists() for file in job_files)


def test_settings_file_overrides_individual_values(tmp_path):
    file = tmp_path / "settings.toml"
    file.write_text(
        '[mileage]\nhighest = 400\n[service.synonyms]\nTowing = "Storing"\n'
    )
    settings = load_settings(file)
    assert (settings.mileage.highest, settings.mileage.assumed) == (400, 150)
    assert settings.service.synonyms == {
        **DEFAULT_SETTINGS.service.synonyms,
        "Towing": "Storing",
    }


@pytest.mark.parametrize(
    "overrides",
    [{"milage": {}}, {"mileage": {"assumed": 700}}, {"matching": {"plate": 85}}],
)
def test_invalid_settings_are_rejected(overrides):
    with pytest.raises(ValueError):
        load_settings(**overrides)
