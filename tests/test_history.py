"""Tests for service history filtering, date ranges and pagination."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from fleetspark.plans import history
from fleetspark.plans.history import HistoryFilter, Period
from fleetspark.queries.history import history_search, most_active_vehicle
from fleetspark.queries.inputs import read_table
from fleetspark.queries.wear import tire_lifetime
from fleetspark.sources.csv import CsvSnapshot
from tests.bruteforce import reports
from tests.bruteforce.ledger import warranty_coverage
from tests.odd_fleet import POOL_PLATE
from tests.support import assert_same_rows, collect_as_dicts


def is_created_in_period(unit, *date_parts):
    return (
        unit["created_at"]
        and unit["created_at"].timetuple()[: len(date_parts)] == date_parts
    )


@pytest.mark.parametrize(
    ("criteria", "passes"),
    [
        (
            HistoryFilter(vehicle_plate="All", sku="All", location_category="All"),
            lambda unit: True,
        ),
        (
            HistoryFilter(period=Period.day(date(2025, 5, 31))),
            lambda unit: is_created_in_period(unit, 2025, 5, 31),
        ),
        (
            HistoryFilter(period=Period.month(2024, 2)),
            lambda unit: is_created_in_period(unit, 2024, 2),
        ),
        (HistoryFilter(excluded_skus=["T-1"]), lambda unit: unit["sku"] != "T-1"),
        (
            HistoryFilter(
                vehicle_plate=POOL_PLATE, warranty_coverage="PACKAGE_SERVICE"
            ),
            lambda unit: (unit["vehicle_plate"], unit["warranty_coverage"])
            == (POOL_PLATE, "PACKAGE_SERVICE"),
        ),
    ],
)
def test_history_search_applies_filters(odd, criteria, passes):
    log_ids = sorted(
        row.log_id for row in history_search(odd.spark, odd.folder, criteria).collect()
    )
    assert log_ids and log_ids == sorted(
        unit["log_id"] for unit in warranty_coverage(odd.tables) if passes(unit)
    )


@pytest.mark.parametrize("report", [tire_lifetime, most_active_vehicle])
def test_filtered_report_uses_only_matching_units(odd, report):
    filtered_tables = odd.tables | {
        "part_logs": [
            unit for unit in odd.tables["part_logs"] if is_created_in_period(unit, 2025)
        ]
    }
    rows = collect_as_dicts(
        report(odd.spark, odd.folder, HistoryFilter(period=Period.year(2025)))
    )
    assert_same_rows(rows, getattr(reports, report.__name__)(filtered_tables))


def test_tire_lifetime_uses_full_history_baselines_and_exports_csv(odd, tmp_path):
    criteria = HistoryFilter(period=Period.year(2025))
    rows = collect_as_dicts(
        tire_lifetime(
            odd.spark,
            odd.folder,
            criteria,
            whole_histories=True,
            download=str(tmp_path),
        )
    )
    assert_same_rows(
        rows,
        [
            lifetime
            for lifetime in reports.tire_lifetime(odd.tables)
            if is_created_in_period(lifetime, 2025)
        ],
    )
    exported_df = CsvSnapshot(odd.spark, str(tmp_path)).read(
        StructType.fromDDL("log_id bigint, life_km bigint")
    )
    assert_same_rows(collect_as_dicts(exported_df), rows)


def test_filters_are_pushed_down_to_file_scan(odd, capsys):
    history_search(
        odd.spark, odd.folder, HistoryFilter(sku="T-1", period=Period.year(2025))
    ).explain("formatted")
    (pushed_filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert (
        "EqualTo(sku,T-1)" in pushed_filters
        and "GreaterThanOrEqual(created_at" in pushed_filters
    )


@pytest.mark.parametrize("top_k_rows", [10_000, 0])
def test_pagination_has_no_overlaps_or_gaps(odd, strained, monkeypatch, top_k_rows):
    monkeypatch.setattr(history, "TOP_K_ROWS", top_k_rows)
    ledger_df = read_table(strained, odd.folder, "part_logs")
    pages = [
        history.page(ledger_df, page_number, 250).orderBy("position").collect()
        for page_number in (1, 2, 3, 4)
    ]
    expected_rows = ledger_df.orderBy(
        ledger_df.created_at.desc_nulls_last(), "log_id"
    ).collect()
    assert [len(page) for page in pages] == [250, 250, 100, 0]
    assert [row.log_id for page in pages for row in page] == [
        row.log_id for row in expected_rows
    ]
