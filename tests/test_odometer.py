"""Example-based tests for odometer repair, plus invariant checks for strict repair."""

from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from fleetspark.config import load_settings
from fleetspark.plans.odometer import repair
from fleetspark.plans.odometer_strict import repair_strictly
from fleetspark.queries.odometer import repair_odometer_strict
from tests.bruteforce.cells import exact_days_between, group_by_non_null_key, sort_rows
from tests.support import assert_same_rows

START = datetime(2025, 1, 1)


def run_odometer_repair(spark, method, vehicles):
    """Repair ``{vin: {day: reading}}``; VINs that start with "new" were delivered on day 0."""
    visits = [
        (vin, START + timedelta(days=day), km)
        for vin, readings in vehicles.items()
        for day, km in readings.items()
    ]
    visits_df = spark.createDataFrame(
        [(row_id, *visit) for row_id, visit in enumerate(visits)],
        "row_id long, vehicle_vin string, created_at timestamp_ntz, odometer long",
    )
    assets_df = spark.createDataFrame(
        [
            (row_id, vin, "2025-01-01")
            for row_id, vin in enumerate(vehicles)
            if vin.startswith("new")
        ],
        "row_id long, vin string, delivery_date string",
    )
    rows = (
        method(visits_df, assets_df, load_settings(mileage={"jitter": 0}))
        .orderBy("row_id")
        .collect()
    )
    return {
        vin: [row.odometer_clean for row in rows if row.vehicle_vin == vin]
        for vin in vehicles
    }


def test_default_repair(spark):
    vehicles = {
        "spike": {0: 1000, 10: 50000, 20: 3000},
        "new, believable drop": {10: 50000, 20: 3000},
        "new, blank start": {10: 0, 20: None},
        "halves": {0: 1001, 0.01: 0, 0.02: 0},
    }
    assert run_odometer_repair(spark, repair, vehicles) == {
        "spike": [1000, 2500, 4000],
        "new, believable drop": [50000, 3000],
        "new, blank start": [1500, 3000],
        "halves": [1001, 1002, 1004],
    }


def test_strict_repair(spark):
    vehicles = {
        "sound": {0: 1000, 10: 2000, 20: 7000},
        "typo first": {0: 50000, 10: 10000, 20: 11000},
        "new, blank start": {10: None, 20: 2800},
        "stuck": {0: 1000, 10: 1000, 20: 2000},
        "new, believable drop": {10: 50000, 20: 3000},
        "new, believable leap": {100: 100, 101: 15000, 200: 30000},
        "own pace": {0: 0, 10: 5000, 20: 10000, 30: 0, 31: 15500, 80: 40000},
    }
    assert run_odometer_repair(spark, repair_strictly, vehicles) == {
        "sound": [1000, 2000, 7000],
        "typo first": [8500, 10000, 11000],
        "new, blank start": [1500, 2800],
        "stuck": [1000, 2500, 4000],
        "new, believable drop": [50000, 51500],
        "new, believable leap": [100, 700, 30000],
        "own pace": [0, 5000, 10000, 11500, 12100, 40000],
    }


def test_jitter_varies_estimates_within_bounds(spark):
    visits_df = spark.createDataFrame(
        [
            (
                2 * bike + visit,
                str(bike),
                START + timedelta(days=10 * visit),
                1000 - 1000 * visit,
            )
            for bike in range(50)
            for visit in (0, 1)
        ],
        "row_id long, vehicle_vin string, created_at timestamp_ntz, odometer long",
    )
    assets_df = spark.createDataFrame(
        [], "row_id long, vin string, delivery_date string"
    )
    deltas = {
        row.odometer_clean - 1000
        for row in repair(visits_df, assets_df).filter("odometer = 0").collect()
    }
    assert len(deltas) > 30 and 1200 <= min(deltas) and max(deltas) <= 1800


@pytest.mark.parametrize("query", [repair_odometer_strict])
def test_strict_repair_readings_increase_within_daily_limit(dataset, query):
    rows = sort_rows(dataset.answer(query), "created_at", "row_id")
    assert len(rows) == len(dataset.tables["work_orders"])
    for row in rows:
        is_unchanged = row["odometer_clean"] == (
            row["odometer"] if (row["odometer"] or 0) >= 0 else None
        )
        assert is_unchanged == (row["repair"] is None)
        assert is_unchanged or (row["vehicle_vin"] and row["created_at"])
    for history in group_by_non_null_key(
        [row for row in rows if row["created_at"]], "vehicle_vin"
    ):
        for prev_row, row in pairwise(history):
            if prev_row["odometer_clean"] is not None:
                days = (
                    exact_days_between(prev_row["created_at"], row["created_at"]) or 1
                )
                assert (
                    1
                    <= row["odometer_clean"] - prev_row["odometer_clean"]
                    <= max(600 * days, 1)
                )


def test_slicing_does_not_change_strict_repair(datasets):
    assert_same_rows(
        *(datasets[name].answer(repair_odometer_strict) for name in ("odd", "strained"))
    )
