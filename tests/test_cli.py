"""End-to-end CLI tests, from argument parsing to output tables."""

from collections import Counter

import pytest

from fleetspark.cli import main
from fleetspark.queries.warranty import warranty_cost_breakdown
from fleetspark.sources.csv import CsvSnapshot
from fleetspark.sources.schemas import SCHEMAS
from fleetspark.sources.warehouse import Warehouse
from tests.bruteforce.ledger import ledger_full_rebuild
from tests.bruteforce.reports import stream_roadside_sla, tracking_status_upsert
from tests.odd_fleet import POOL_PLATE
from tests.support import assert_same_rows, collect_as_dicts, write_rows


@pytest.fixture
def warehouse(odd, tmp_path):
    return Warehouse(odd.spark, odd.folder, tmp_path)


@pytest.fixture
def run(warehouse):
    def run_cli(*args):
        main(
            ["--inputs", warehouse.inputs, "--warehouse", warehouse.root, *args],
            warehouse.spark,
        )

    return run_cli


def test_report_reads_job_output(odd, warehouse, run):
    run("ledger-rebuild")
    run(
        "report",
        "history_search",
        "--vehicle-plate",
        POOL_PLATE,
        "--from",
        "2026-01-01",
        "--save-as",
        "pool",
    )
    units = ledger_full_rebuild(odd.tables)
    recent_units = [
        unit for unit in units if unit["created_at"] and unit["created_at"].year == 2026
    ]
    assert (
        warehouse.read("pool").count()
        == sum(unit["vehicle_plate"] == POOL_PLATE for unit in recent_units)
        > 0
    )

    breakdown_df = (
        warranty_cost_breakdown(odd.spark, warehouse)
        .groupBy("warranty_coverage")
        .sum("units")
    )
    assert dict(breakdown_df.collect()) == Counter(
        unit["warranty_coverage"] for unit in units
    )


def test_report_prints_to_stdout(odd, run, capsys):
    run("report", "history_page", "--page-size", "3")
    assert capsys.readouterr().out.count(f"|{len(odd.tables['part_logs'])} ") >= 3


def test_compaction_preserves_rows(odd, warehouse, run):
    run("tracking")
    run("compact", "tracking_status")
    assert_same_rows(
        collect_as_dicts(warehouse.read("tracking_status")),
        tracking_status_upsert(odd.tables),
    )


def test_snapshot_writes_csv_alongside_table(odd, run, tmp_path):
    run("snapshot", "roadside_calls")
    snapshot_df = CsvSnapshot(odd.spark, str(tmp_path / "roadside_calls_csv")).read(
        SCHEMAS["roadside_calls"]
    )
    assert_same_rows(
        collect_as_dicts(snapshot_df.select("call_id", "response_minutes")),
        odd.tables["roadside_calls"],
    )


def test_stream_processes_all_landing_files(odd, warehouse, run, tmp_path):
    write_rows(
        tmp_path / "landing" / "roadside_calls" / "all.parquet",
        "roadside_calls",
        odd.tables["roadside_calls"],
    )
    run("stream", "roadside", "--landing", str(tmp_path / "landing"))
    assert_same_rows(
        collect_as_dicts(warehouse.read("roadside_sla")),
        stream_roadside_sla(odd.tables),
    )


@pytest.mark.parametrize(
    "command",
    [
        ["work-orders", "--from", "2025-06-01", "--to", "2025-05-01"],
        ["work-orders", "--from", "last week"],
        ["report", "fleet_kpis", "--sku", "T-1"],
    ],
)
def test_invalid_arguments_exit_before_writing(run, tmp_path, command):
    with pytest.raises(SystemExit):
        run(*command)
    assert not list(tmp_path.iterdir())
