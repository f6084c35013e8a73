"""Tests that the streaming ledger recomputes only units affected by incoming lines and matches a full rebuild."""

import logging
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetspark.operators.ordered import SLICE_ROWS_CONF, TASK_ROWS_CONF
from fleetspark.plans.ledger import UNIT_ID
from fleetspark.plans.lines import SOURCES, line_history_order
from fleetspark.sources.layouts import PARTITION_BYTES_KEY
from fleetspark.sources.warehouse import Warehouse
from fleetspark.streaming.landing import LandingZone
from fleetspark.streaming.ledger import LIVE_LEDGER, RECEIVED_LINES, start_ledger_sync
from tests.bruteforce.cells import read_time
from tests.bruteforce.ledger import ledger_full_rebuild
from tests.support import assert_same_rows, collect_as_dicts, wreck, write_rows

COMPARED_COLUMNS = (
    *UNIT_ID,
    "customer_type",
    "bike_type",
    "total_no",
    "yearly_no",
    "warranty_coverage",
)


@pytest.fixture
def deliver(caplog):
    """Provide a function that lands one batch, runs the stream to completion and returns the units-written count."""
    caplog.set_level(logging.INFO, "fleetspark.jobs")

    def run_batch(warehouse, landing_dir, batch_name, rows_by_source):
        for source in SOURCES:
            write_rows(
                landing_dir / source / f"{batch_name}.parquet",
                source,
                rows_by_source.get(source, ()),
            )
        start_ledger_sync(warehouse, LandingZone(str(landing_dir))).awaitTermination()
        return [
            record.args[0]
            for record in caplog.records
            if record.name == "fleetspark.jobs"
        ][-1]["units_stored"]

    return run_batch


def test_late_line_does_not_rewrite_earlier_month_partitions(odd, tmp_path, deliver):
    warehouse = Warehouse(odd.spark, odd.folder, tmp_path / "warehouse")
    files = []
    for batch_id, months in enumerate([(1, 2, 4), (3,)]):
        rows = [
            dict(
                row_id=month,
                vehicle_license_plate="Q 1 Q",
                created_at=f"1/{month}/2025",
            )
            for month in months
        ]
        deliver(warehouse, tmp_path / "landing", batch_id, {"service_items": rows})
        files.append(set(warehouse.read(LIVE_LEDGER).inputFiles()))
    assert sorted(file.split("/")[-2] for file in files[0] & files[1]) == [
        "_partition=202501",
        "_partition=202502",
    ]


def test_late_line_rewrites_under_ten_percent_of_large_affected_months(
    odd, tmp_path, deliver
):
    session = odd.spark.newSession()
    session.conf.set(PARTITION_BYTES_KEY, "1500")
    warehouse = Warehouse(session, odd.folder, tmp_path / "warehouse")

    def make_line(row_id, plate, day):
        return dict(
            row_id=row_id,
            order_number=str(row_id),
            vehicle_license_plate=plate,
            sku="P-1",
            created_at=day,
        )

    initial_lines = [
        make_line(row_id, f"Q {row_id // 2} Q", f"10/{1 + row_id % 2}/2025")
        for row_id in range(4000)
    ]
    deliver(warehouse, tmp_path / "landing", 0, {"service_items": initial_lines})
    files_before = warehouse.read(LIVE_LEDGER).inputFiles()
    assert (
        deliver(
            warehouse,
            tmp_path / "landing",
            1,
            {"service_items": [make_line(4000, "Q 7 Q", "5/1/2025")]},
        )
        == 3
    )

    units_df = warehouse.read(LIVE_LEDGER)
    assert 3 <= units_df.filter(~F.input_file_name().isin(files_before)).count() < 400
    expected_totals = {row_id: 1 + row_id % 2 for row_id in range(4000)} | {
        4000: 1,
        14: 2,
        15: 3,
    }
    assert sorted(units_df.select("row_id", "total_no").collect()) == sorted(
        expected_totals.items()
    )


def test_batch_does_not_read_lines_or_units_from_unaffected_months(
    odd, strained, tmp_path, deliver
):
    warehouse = Warehouse(strained, odd.folder, tmp_path)
    base_line = dict(vehicle_license_plate="Q 1 Q", sku="P-1")
    initial_lines = [
        base_line
        | dict(row_id=month, created_at=f"1/{month}/2025", bike_type=f"H{month}")
        for month in (1, 3)
    ]
    deliver(warehouse, tmp_path / "landing", 0, {"service_items": initial_lines})
    files = (
        file
        for name in (LIVE_LEDGER, RECEIVED_LINES)
        for file in (tmp_path / name).rglob("*.parquet")
    )
    backups = {file: file.read_bytes() for file in files}
    for file in backups:
        wreck(file)
    deliver(
        warehouse,
        tmp_path / "landing",
        1,
        {"service_items": [base_line | dict(row_id=5, created_at="1/5/2025")]},
    )
    for file, contents in backups.items():
        file.write_bytes(contents)
    units_df = warehouse.read(LIVE_LEDGER).select("row_id", "total_no", "bike_type")
    assert len(backups) == 4 and sorted(units_df.collect()) == [
        (1, 1, "H1"),
        (3, 2, "H3"),
        (5, 3, "H3"),
    ]


def test_only_backward_fill_recomputes_earlier_months(odd, tmp_path, deliver):
    warehouse = Warehouse(odd.spark, odd.folder, tmp_path / "warehouse")

    def make_line(row_id, day, **attributes):
        return {
            "row_id": row_id,
            "vehicle_license_plate": "Q 1 Q",
            "sku": "P-1",
            "created_at": day,
        } | attributes

    batches = [
        [
            make_line(1, "2025-01-10", bike_type="H3"),
            make_line(2, "2025-02-10"),
            make_line(3, "2025-04-10"),
        ],
        [make_line(4, "2025-03-10")],
        [make_line(5, "2025-05-10", customer_type="GEL")],
    ]
    written_counts = [
        deliver(warehouse, tmp_path / "landing", batch_id, {"service_items": rows})
        for batch_id, rows in enumerate(batches)
    ]
    units = (
        warehouse.read(LIVE_LEDGER)
        .select("total_no", "row_id", "customer_type", "bike_type")
        .collect()
    )
    assert written_counts == [3, 2, 5]
    assert sorted(map(tuple, units)) == [
        (total_no, row_id, "GEL", "H3")
        for total_no, row_id in enumerate((1, 2, 4, 3, 5), 1)
    ]


def test_incremental_running_counts_match_full_rebuild(
    odd, strained, tmp_path, deliver
):
    warehouse = Warehouse(strained, odd.folder, tmp_path / "warehouse")

    def is_recent(row):
        return (read_time(row["created_at"]) or datetime.min) >= datetime(
            2025, 5, 31, 9
        )

    for recent in (False, True):
        rows_by_source = {
            source: [row for row in odd.tables[source] if is_recent(row) == recent]
            for source in SOURCES
        }
        written_count = deliver(warehouse, tmp_path / "landing", recent, rows_by_source)
    expected = ledger_full_rebuild(odd.tables)
    assert written_count < len(expected)
    assert_same_rows(
        collect_as_dicts(warehouse.read(LIVE_LEDGER).select(*COMPARED_COLUMNS)),
        expected,
    )


@pytest.mark.parametrize("count", [20_000, 60_000])
def test_line_history_partitions_stay_below_task_row_target(spark, count):
    session = spark.newSession()
    for conf_key in (SLICE_ROWS_CONF, TASK_ROWS_CONF):
        session.conf.set(conf_key, "2000")
    lines_df = session.range(count).selectExpr(
        "'part_usage' AS source_system",
        "id AS row_id",
        "if(id % 10 = 0, 'POOL', string(id div 20)) AS vehicle_plate",
        "timestamp_seconds(id)::timestamp_ntz AS created_at",
    )
    tasks_df = (
        line_history_order(lines_df)
        .partition(lines_df)
        .select(F.spark_partition_id().alias("task"))
    )
    partition_sizes = [size for _, size in tasks_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == count and max(partition_sizes) < 2000
