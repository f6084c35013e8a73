"""Tests that incremental loads, edits and lookups scale with affected rows, not table size. All data is synthetic."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetspark.cli import main
from fleetspark.config import DEFAULT_SETTINGS
from fleetspark.jobs import ledger, lookups, sheets, tracking
from fleetspark.jobs.report import WARNING
from fleetspark.jobs.submissions import ParsedSubmissions
from fleetspark.operators.keyed import conform, prefilter_with_pushdown
from fleetspark.plans import intake, totals
from fleetspark.plans.history import HistoryFilter, Period
from fleetspark.plans.ledger import UNIT_ID
from fleetspark.queries.history import history_search
from fleetspark.sources.derived import (
    FILE,
    catch_up,
    get_column_maxima,
    build_lookup_layout,
)
from fleetspark.sources.layouts import PARTITION_BYTES_KEY, by_hash, by_range
from fleetspark.sources.loading import append_new_keys
from fleetspark.sources.schemas import SCHEMAS
from fleetspark.sources.warehouse import Warehouse
from tests.bruteforce.ledger import ledger_full_rebuild
from tests.support import (
    assert_same_rows,
    collect_as_dicts,
    rows_scanned,
    wreck,
    write_rows,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse with tiny partitions and no auto-broadcast, so 1 MB behaves like a large table."""
    session = spark.newSession()
    session.conf.set(PARTITION_BYTES_KEY, "20000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Warehouse(session, tmp_path / "nothing", tmp_path / "out")


def generate_rows(warehouse, table, count, first=0, **exprs):
    """Generate rows for an input table, with columns defined as SQL expressions over a sequential ``id``."""
    ids_df = warehouse.spark.range(first, first + count)
    return conform(
        ids_df.selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items())),
        SCHEMAS[table],
    )


def generate_units(warehouse, count, first=0):
    """Generate units 20 minutes apart. Each vehicle has four consecutive orders of five units."""
    exprs = dict(
        vehicle_plate="concat('B ', hash(id div 20))",
        order_number="concat('WO-', hash(id div 5))",
    )
    exprs |= dict(
        created_at="timestamp_ntz '2024-01-01' + id * interval 20 minutes",
        sku="concat('P-', id % 7)",
    )
    return generate_rows(warehouse, "part_logs", count, first, log_id="id", **exprs)


def count_rows_in_new_files(table, files_before):
    return table.read().filter(~F.input_file_name().isin(files_before)).count()


@pytest.mark.parametrize("layout", [by_hash("id"), by_range("id")])
def test_partition_count_grows_with_table_size(warehouse, layout):
    table = warehouse.table("growing", layout)
    counts = []
    for start, end in ((0, 10), (10, 3000), (2990, 12_000), (12_000, 12_010)):
        df = warehouse.spark.range(start, end).withColumn(
            "filler", F.sha1(F.col("id").cast("string"))
        )
        table.upsert(df, ["id"]) if start == 2990 else table.append(df)
        counts.append(
            len({folder.rpartition("=")[2] for folder in table.folders_in_use()})
        )
    assert (
        counts[0] == 1 and 1 < counts[1] < counts[2] / 2 and counts[3] - counts[2] <= 1
    )
    assert table.read().agg(F.count("*"), F.count_distinct("id")).first() == (
        12_010,
        12_010,
    )


def test_derived_table_refreshes_after_appends_rewrites_and_definition_changes(
    warehouse,
):
    source = warehouse.table("source", "id div 10")
    derived = warehouse.table("derived", build_lookup_layout("value"))

    def refresh(factor):
        value_expr = f"id * {factor} AS value"
        with rows_scanned(warehouse.spark) as scanned:
            catch_up(
                derived,
                [source],
                lambda df: df.selectExpr(FILE, value_expr),
                recipe=value_expr,
            )
        assert_same_rows(
            collect_as_dicts(derived.read().drop(FILE)),
            collect_as_dicts(source.read().selectExpr(value_expr)),
        )
        return scanned("/source/")

    source.replace(warehouse.spark.range(25))
    assert [refresh(2), refresh(2)] == [25, 0]
    source.append(warehouse.spark.range(40, 43))
    assert refresh(2) == 3 and get_column_maxima(source, "id") == {"id": 42}
    source.rewrite_around(
        warehouse.spark.range(40, 41), lambda df: df.filter("id < 42")
    )
    assert [refresh(2), refresh(3)] == [2, 27] and get_column_maxima(source, "id") == {
        "id": 41
    }


@pytest.mark.parametrize("count", [3, 5000])
def test_prefilter_handles_small_and_large_key_sets_and_nulls(warehouse, count):
    stored_df = warehouse.spark.range(20_000).selectExpr("nullif(id, 9) AS id")
    batch_df = warehouse.spark.range(count).selectExpr("nullif(id * 3 + 6, 9) AS id")
    assert [
        prefilter_with_pushdown(stored_df, batch_df, "id", match_nulls).count()
        for match_nulls in (False, True)
    ] == [count - 1, count]


def test_typed_append_accepts_reused_row_ids_and_skips_already_loaded_rows(warehouse):
    def make_sheet(week, count=500):
        exprs = dict(
            order_number=f"concat('{week}-', id)",
            odometer="if(id % 50 = 0, 'unread', '12')",
        )
        return generate_rows(warehouse, "part_usage", count, row_id="id", **exprs)

    loads = [
        (make_sheet("a"), None),
        (make_sheet("b"), None),
        (make_sheet("a").orderBy(F.desc("row_id")), None),
    ]
    loads += [(make_sheet("c", 100), "growing"), (make_sheet("c", 150), "growing")]
    metrics = [
        tuple(sheets.append_typed(warehouse, df, load=load_id).figures.values())
        for df, load_id in loads
    ]
    assert metrics == [
        (490, 10, 0),
        (490, 10, 0),
        (0, 0, 500),
        (98, 2, 0),
        (49, 1, 100),
    ]
    assert sorted(
        row.lines for row in sheets.count_lines_by_load(warehouse).collect()
    ) == [3, 10, 10, 147, 490, 490]


def test_typed_append_resumes_after_failure_between_writes(warehouse, tmp_path):
    usage_df = generate_rows(
        warehouse, "part_usage", 10, row_id="id", odometer="if(id < 3, 'unread', '12')"
    )
    sheets.append_typed(warehouse, usage_df)
    shutil.copytree(
        tmp_path / "out" / sheets.TYPED_USAGE_TABLE,
        tmp_path / "stopped" / sheets.TYPED_USAGE_TABLE,
    )
    retry_result = sheets.append_typed(
        Warehouse(warehouse.spark, tmp_path / "stopped"), usage_df
    )
    assert retry_result.figures == {"inserted": 0, "rejected": 3, "skipped": 7}


def test_small_edit_batch_rewrites_under_ten_percent_of_tracking_table(warehouse):
    def make_edits(count, first, order_expr, primed_expr):
        exprs = dict(
            edit_id="id",
            edited_at="timestamp_seconds(id)",
            sku="'P-1'",
            vehicle_plate="'B 1 A'",
        )
        return generate_rows(
            warehouse,
            "tracking_edits",
            count,
            first,
            order_number=order_expr,
            is_primed=primed_expr,
            **exprs,
        )

    warehouse.spark.conf.set(PARTITION_BYTES_KEY, "1400")
    tracking.save_edits(warehouse, make_edits(20_000, 0, "id", "true"))
    table = warehouse.table(tracking.TRACKING_TABLE)
    files_before = table.read().inputFiles()
    assert (
        tracking.save_edits(
            warehouse, make_edits(20, 20_000, "id % 20 * 997", "false")
        )["lines_written"]
        == 20
    )
    assert 20 < count_rows_in_new_files(table, files_before) < 2000
    assert dict(table.read().groupBy("changes").count().collect()) == {1: 19_980, 2: 20}


def test_small_append_scans_under_ten_percent_of_stored_keys(warehouse):
    def append_range(*bounds):
        df = warehouse.spark.range(*bounds).selectExpr("hex(xxhash64(id)) AS key", "id")
        return append_new_keys(warehouse.table("usage"), df, ["key"], ["id"]).count()

    assert [append_range(60_000), append_range(60_000, 61_000)] == [60_000, 1000]
    with rows_scanned(warehouse.spark) as scanned:
        assert append_range(60_900, 61_400) == 400
    assert scanned("/usage/_index") == 1000 and scanned("/usage/_write") < 2000


def test_backfill_rewrites_only_patched_partitions(warehouse):
    exprs = dict(
        customer_type="if(id = 7, null, 'GEL')",
        bike_type="'UNKNOWN'",
        delivery_date="'2024-01-01'",
    )
    table = warehouse.table("part_usage")
    table.replace(
        generate_rows(
            warehouse,
            "part_usage",
            20_000,
            row_id="id",
            vehicle_license_plate="id",
            **exprs,
        )
    )

    def backfill(plate):
        warehouse.table("assets").replace(
            generate_rows(
                warehouse, "assets", 1, row_id="id", plate=plate, bike_type="'H3'"
            )
        )
        return sheets.backfill_usage(warehouse)["cells_changed"], set(
            table.folders_in_use()
        )

    (
        (initial_count, initial_dirs),
        (noop_count, noop_dirs),
        (patched_count, patched_dirs),
    ) = map(backfill, ("-1", "-1", "15000"))
    assert (initial_count, noop_count, patched_count) == (1, 0, 1)
    assert (
        len(initial_dirs) > 5
        and noop_dirs == initial_dirs
        and len(patched_dirs - initial_dirs) == len(initial_dirs - patched_dirs) == 1
    )
    assert dict(table.read().groupBy("bike_type").count().collect()) == {
        "UNKNOWN": 19_999,
        "H3": 1,
    }


class FormFolder:
    """Form input files for the nightly run, plus an uncorrupted copy used to compute the expected rows."""

    def __init__(self, warehouse, folder):
        self._warehouse = warehouse
        self._live = folder / "forms 100%"
        self._intact = folder / "intact"

    def export(self, name, **timestamps_by_source):
        rows = [
            {
                "row_id": row_id,
                "source": source,
                source.lower(): {"timestamp": timestamp},
            }
            for source, timestamps in timestamps_by_source.items()
            for row_id, timestamp in timestamps.items()
        ]
        for root in (self._live, self._intact):
            write_rows(root / "intake_forms.parquet" / name, "intake_forms", rows)

    def wreck(self, name):
        wreck(self._live / "intake_forms.parquet" / name)

    def night(self):
        """Run an incremental parse, assert it matches a full parse, and return the newly parsed row count."""
        parsed = ParsedSubmissions(
            Warehouse(self._warehouse.spark, self._live, self._warehouse.root),
            DEFAULT_SETTINGS,
        )
        expected = intake.read_submissions(
            Warehouse(self._warehouse.spark, self._intact).read("intake_forms")
        )
        assert_same_rows(
            collect_as_dicts(parsed.due_between(None, None)),
            collect_as_dicts(intake.due_between(expected, None, None)),
        )
        parsed.save()
        return parsed.newly_parsed()


def test_incremental_parse_reads_only_new_or_modified_form_files(warehouse, tmp_path):
    forms = FormFolder(warehouse, tmp_path)
    old_file = "old [1].parquet"
    new_file = "new é 50%.parquet"
    forms.export(old_file, S1={1: "1/2/2025", 2: "2/2/2025", 3: "3/2/2025"})
    assert forms.night() == 3
    forms.wreck(old_file)
    forms.export(new_file, S1={11: "2/13/2025"}, S3={4: "7/2/2025"})
    assert forms.night() == 2
    # The new S3 row has a lower row_id than those already parsed for S1 in this file.
    forms.export(
        new_file,
        S1={11: "2/13/2025", 12: "6/2/2025"},
        S3={4: "7/2/2025", 5: "8/2/2025"},
    )
    assert forms.night() == 2
    # Delete a row. Double-counting the remaining month-first date would flip the form's inferred date format.
    forms.export(new_file, S1={11: "2/13/2025"}, S3={4: "7/2/2025", 5: "8/2/2025"})
    assert [forms.night(), forms.night()] == [1, 0]


def test_edit_reparses_form_files_with_overlapping_row_id_ranges(warehouse, tmp_path):
    forms = FormFolder(warehouse, tmp_path)
    forms.export("odd.parquet", S1={1: "1/2/2025", 3: "3/2/2025"})
    forms.export("even.parquet", S1={2: "2/2/2025"})
    assert forms.night() == 3
    forms.export("odd.parquet", S1={1: "1/2/2025", 3: "13/3/2025"})
    assert forms.night() == 3


def test_incremental_sync_skips_processed_files_and_matches_full_rebuild(
    warehouse, tmp_path
):
    def make_line(row_id, day):
        values = dict(
            order_number=f"WO-{row_id}",
            vehicle_license_plate=f"Q {row_id % 2} Q",
            sku="K-1",
            quantity="2",
        )
        return (
            dict.fromkeys(SCHEMAS["part_usage"].names)
            | values
            | dict(row_id=row_id, created_at=day)
        )

    days = [
        "2025-01-10",
        "2025-02-10",
        "2025-03-14",
        "2025-03-16",
        "2025-03-20",
        "2025-04-02",
        "2025-05-01",
    ]
    lines = [make_line(row_id, day) for row_id, day in enumerate(days)]
    asset = dict.fromkeys(SCHEMAS["assets"].names) | dict(
        customer_type="GEL", delivery_date="2024-03-15"
    )
    part = dict.fromkeys(SCHEMAS["part_catalog"].names) | dict(
        row_id=1, sku="K-1", limit_per_year="3"
    )
    tables = dict.fromkeys(SCHEMAS, []) | {
        "assets": [
            asset | dict(row_id=asset_id, plate=f"Q {asset_id} Q")
            for asset_id in (0, 1)
        ],
        "part_catalog": [part | dict(warranty_type="PACKAGE_SERVICE")],
    }
    input_dir = write_tables(tmp_path / "in", tables | {"part_usage": lines[:4]})
    fleet_warehouse = Warehouse(warehouse.spark, input_dir, warehouse.root)
    batch_path = tmp_path / "week.parquet"
    assert ledger.sync_new_lines(fleet_warehouse)["inserted_units"] == 8

    backups = {
        file: file.read_bytes()
        for file in (tmp_path / "out" / ledger.LEDGER_TABLE).rglob("*.parquet")
    }
    for file in (*backups, input_dir / "part_usage.parquet"):
        wreck(file)
    write_rows(batch_path, "part_usage", lines[4:])
    fleet_warehouse.table("part_usage").append(
        fleet_warehouse.spark.read.parquet(str(batch_path))
    )
    assert [
        job(fleet_warehouse)["inserted_units"]
        for job in (ledger.sync_new_lines, ledger.load_missing_orders)
    ] == [6, 0]

    for file, contents in backups.items():
        file.write_bytes(contents)
    units_df = fleet_warehouse.read(ledger.LEDGER_TABLE).select(
        *UNIT_ID, "total_no", "yearly_no", "warranty_coverage"
    )
    assert_same_rows(
        collect_as_dicts(units_df), ledger_full_rebuild(tables | {"part_usage": lines})
    )


def test_collecting_unprocessed_lines_does_not_rescan_stored_keys(warehouse):
    lines_df = generate_units(warehouse, 200).withColumn("row_id", F.col("log_id"))
    keys_df = warehouse.table("stored_keys").replace(
        totals.loaded_keys(lines_df.filter("row_id < 150"))
    )
    unprocessed_df = totals.LoadedKeyLookup(lines_df, keys_df, None).without_handled(
        lines_df
    )
    with rows_scanned(warehouse.spark) as scanned:
        assert sorted(row.row_id for row in unprocessed_df.collect()) == list(
            range(150, 200)
        )
    assert scanned("/stored_keys/") == 0


def test_history_search_by_plate_or_order_skips_most_row_groups(warehouse):
    target_row = (
        ledger.get_ledger_table(warehouse)
        .replace(generate_units(warehouse, 60_000))
        .filter("log_id = 31000")
        .first()
    )
    for column, expected_count in (("vehicle_plate", 20), ("order_number", 5)):
        with rows_scanned(warehouse.spark) as scanned:
            assert (
                history_search(
                    warehouse.spark,
                    warehouse,
                    HistoryFilter(**{column: target_row[column]}),
                ).count()
                == expected_count
            )
        assert expected_count <= scanned("/part_logs/") < 6000


def test_served_ledger_small_upserts_and_lookups_touch_few_rows(warehouse, capsys):
    lookups.load_units(warehouse, generate_units(warehouse, 60_000))
    table = warehouse.table(lookups.SERVED_LEDGER_TABLE)
    batch_df = generate_units(warehouse, 40, 59_980)
    batch_df = batch_df.withColumn(
        "sku", F.when(F.col("log_id") >= 59_990, "RARE").otherwise(F.col("sku"))
    )
    files_before = table.read().inputFiles()
    assert lookups.load_units(warehouse, batch_df)["written"] == 30
    assert (
        count_rows_in_new_files(table, files_before) < 6000
        and table.read().count() == 60_020
    )

    folders = table.folders_in_use()
    rerun = lookups.load_units(
        warehouse,
        batch_df.union(batch_df).union(batch_df.withColumn("log_id", F.lit(None))),
    )
    assert (
        rerun.status,
        rerun["without_id"],
        rerun["written"],
        table.folders_in_use(),
    ) == (WARNING, 40, 0, folders)

    target_row = table.read().filter("log_id = 31000").first()
    for column, value, expected_ids in (
        ("sku", "RARE", range(59_990, 60_020)),
        ("vehicle_plate", target_row.vehicle_plate, range(31_000, 31_020)),
        ("order_number", target_row.order_number, range(31_000, 31_005)),
    ):
        with rows_scanned(warehouse.spark) as scanned:
            matches = (
                lookups.lookup_units(warehouse, column, [value, "absent"])
                .select("position", "log_id", "hits")
                .collect()
            )
        assert sorted(matches) == [
            (position, log_id, len(expected_ids))
            for position, log_id in enumerate(reversed(expected_ids), 1)
        ]
        assert scanned(f"/{lookups.SERVED_LEDGER_TABLE}/") < 6000
    assert (
        lookups.lookup_units(
            warehouse, "sku", ["P-0", "P-1"], Period.day(date(2024, 1, 1))
        ).count()
        == 22
    )

    main(
        [
            "--inputs",
            warehouse.root,
            "ledger-lookup",
            "order_number",
            target_row.order_number,
        ],
        warehouse.spark,
    )
    assert capsys.readouterr().out.count(target_row.order_number) == 5


def test_load_units_deduplicates_only_rows_with_repeated_ids(warehouse, monkeypatch):
    warehouse.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    input_counts = []
    original_last_per_key = lookups.last_per_key

    def spy_last_per_key(df, *args):
        input_counts.append(df.count())
        return original_last_per_key(df, *args)

    monkeypatch.setattr(lookups, "last_per_key", spy_last_per_key)
    updates = {"sku": F.lit("NEW"), "ingested_at": F.col("created_at")}
    lookups.load_units(
        warehouse,
        generate_units(warehouse, 500).union(
            generate_units(warehouse, 3).withColumns(updates)
        ),
    )
    lookups.load_units(warehouse, generate_units(warehouse, 100, 500))
    stored_rows = sorted(
        warehouse.read(lookups.SERVED_LEDGER_TABLE).select("log_id", "sku").collect()
    )
    assert stored_rows == [
        (log_id, "NEW" if log_id < 3 else f"P-{log_id % 7}") for log_id in range(600)
    ]
    assert input_counts == [6]
