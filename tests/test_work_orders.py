"""Tests for the work-order job and for rules whose outputs may vary within a range. All input is synthetic."""

from datetime import date, datetime, time, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, load_settings
from fleetspark.jobs.report import SKIPPED
from fleetspark.jobs.submissions import ParsedSubmissions
from fleetspark.jobs.work_orders import FULL, INCREMENTAL, load_work_orders
from fleetspark.plans import complaints, intake, spares
from fleetspark.plans.history import Period
from fleetspark.plans.order_ids import assign_order_ids, may_be_in_id_range
from fleetspark.queries.inputs import read_table
from fleetspark.queries.runs import (
    work_orders_backfill,
    work_orders_full_refresh,
    work_orders_incremental,
)
from fleetspark.queries.work_orders import impute_timeline
from fleetspark.sources.tables import Table
from fleetspark.sources.warehouse import EmptyTableError, Warehouse
from tests.bruteforce import forms, orders
from tests.support import assert_same_rows, collect_as_dicts, write_tables

TIMESTAMP_COLUMNS = ("created_at", "updated_at", "completed_at", "prize_finalized_at")
DEFAULT_MINUTE_RANGES = ((5, 20), (30, 90), (5, 15))
BACKFILL_MINUTE_RANGES = ((5, 30), (15, 90), (5, 60))
SPRING_PERIOD = Period(date(2025, 3, 1), date(2025, 5, 31))


def is_gap_in_range(start, end, minute_range):
    minutes, remainder = divmod(end - start, timedelta(minutes=1))
    return not remainder and minute_range[0] <= minutes <= minute_range[1]


@pytest.mark.parametrize("query", [impute_timeline])
def test_impute_timeline_preserves_valid_timestamps_and_keeps_gaps_in_range(
    dataset, query
):
    results = {row["row_id"]: row for row in dataset.answer(query)}
    assert len(results) == len(dataset.tables["work_orders"])
    for source in dataset.tables["work_orders"]:
        result = results[source["row_id"]]
        anchor = next(
            (
                col
                for col in ("completed_at", "created_at", "updated_at")
                if source[col]
            ),
            None,
        )
        assert result["anchor"] == anchor
        if anchor is None:
            assert all(result[col] == source[col] for col in TIMESTAMP_COLUMNS)
            continue

        shifted_col = anchor if source[anchor].hour < 7 else None
        if created := source["created_at"]:
            hours = (
                range(7, 24)
                if shifted_col == "created_at"
                else range(8, 17) if created.time() == time.min else None
            )
            assert result["created_at"].date() == created.date()
            assert (
                result["created_at"].hour in hours
                if hours
                else result["created_at"] == created
            )
        else:
            assert is_gap_in_range(
                result["created_at"], result["updated_at"], DEFAULT_MINUTE_RANGES[0]
            )

        for (prev_col, col), default_range, repair_range in zip(
            pairwise(TIMESTAMP_COLUMNS), DEFAULT_MINUTE_RANGES, BACKFILL_MINUTE_RANGES
        ):
            prev_ts = result[prev_col]
            current_ts = result[col]
            in_repair_range = is_gap_in_range(prev_ts, current_ts, repair_range)
            assert prev_ts <= current_ts
            if col == shifted_col:
                assert in_repair_range or (
                    current_ts.date() == source[col].date() and current_ts.hour >= 7
                )
            elif source[col]:
                assert (
                    in_repair_range
                    if source[col] < prev_ts
                    else current_ts == source[col]
                )
            elif sum(bool(source[other_col]) for other_col in TIMESTAMP_COLUMNS) == 1:
                assert is_gap_in_range(prev_ts, current_ts, default_range)


def test_impute_timeline_is_deterministic_across_sessions(datasets):
    assert_same_rows(
        datasets["odd"].answer(impute_timeline),
        datasets["strained"].answer(impute_timeline),
    )


@pytest.mark.parametrize("query", [work_orders_full_refresh])
def test_full_refresh_matches_reference_given_same_timestamps(dataset, query):
    rows = dataset.answer(query)
    timestamps = {
        row["row_id"]: {col: row[col] for col in ("created_at", "completed_at")}
        for row in rows
    }
    assert all(row["created_at"] <= row["completed_at"] for row in rows)
    assert_same_rows(rows, orders.build_cleaned_orders(dataset.tables, timestamps))


def test_full_refresh_is_deterministic(datasets):
    assert_same_rows(
        *(
            datasets[name].answer(work_orders_full_refresh)
            for name in ("odd", "strained")
        )
    )


@pytest.mark.parametrize("query", [work_orders_incremental, work_orders_backfill])
def test_appended_orders_have_unique_ids(dataset, query):
    ids = [row["order_id"] for row in dataset.answer(query)]
    assert len(set(ids)) == len(ids) and all(
        order_id.startswith("WO-") for order_id in ids
    )
    if query is work_orders_backfill:
        assert not set(ids) & {row["order_id"] for row in orders.visits(dataset.tables)}


def test_backfill_is_idempotent_across_failures_and_reruns(odd, tmp_path, monkeypatch):
    warehouse = Warehouse(odd.spark, odd.folder, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "append", lambda *_: 1 / 0)
        load_work_orders(warehouse, backfill=SPRING_PERIOD)
    first_run, rerun = (
        load_work_orders(warehouse, FULL, backfill=SPRING_PERIOD) for _ in range(2)
    )

    expected = sorted(row["row_id"] for row in orders.work_orders_backfill(odd.tables))
    stored = collect_as_dicts(warehouse.read("work_orders"))
    inserted = {
        row["form_row_id"]: row for row in stored if row["form_row_id"] is not None
    }
    audit = collect_as_dicts(warehouse.read("work_orders_audit"))
    assert (first_run["written"], rerun["written"], rerun["already_stored"]) == (
        len(expected),
        0,
        len(expected),
    )
    assert sorted(inserted) == sorted(row["form_row_id"] for row in audit) == expected
    assert all(
        inserted[row["form_row_id"]]["order_id"] == row["order_id"] for row in audit
    )
    assert len({row["row_id"] for row in stored}) == len(stored)
    assert_same_rows(
        odd.tables["work_orders"], (row for row in stored if row["form_row_id"] is None)
    )


def test_full_load_writes_time_sorted_orders_with_audit_and_rejects(odd, tmp_path):
    warehouse = Warehouse(odd.spark, odd.folder, tmp_path)
    load_work_orders(warehouse)
    stored = collect_as_dicts(warehouse.read("work_orders"))
    audit = collect_as_dicts(warehouse.read("work_orders_audit"))
    rejected = {
        row["row_id"]: row["outcome"]
        for row in forms.resolve_vehicle_identity(odd.tables)
        if not row["accepted"]
    }

    assert (
        dict(
            warehouse.read("work_orders_rejects")
            .select("row_id", "reject_reason")
            .collect()
        )
        == rejected
    )
    assert len(stored) + len(rejected) == len(forms.intake_harmonize(odd.tables))
    assert all(
        prev_row["created_at"] <= row["created_at"]
        for prev_row, row in pairwise(stored)
    )
    assert {"asset_telemetry", "customer_class", "created_text"} <= stored[0].keys()
    assert not {"is_anomaly", "location_status", "problems"} & stored[0].keys()
    assert {row["order_id"] for row in audit} == {row["order_id"] for row in stored}
    assert {"label", "section", "phrase"} <= next(
        row["problems"][0] for row in audit if row["problems"]
    ).keys()


def test_parsing_is_incremental_unless_inferred_date_order_or_existing_forms_change(
    spark, tmp_path
):
    def run_parser(run_id, *timestamps):
        rows = [
            {"row_id": row_id, "source": "S1", "s1": {"timestamp": ts}}
            for row_id, ts in enumerate(timestamps)
        ]
        warehouse = Warehouse(
            spark,
            write_tables(tmp_path / str(run_id), {"intake_forms": rows}),
            tmp_path / "out",
        )
        parsed = ParsedSubmissions(warehouse, DEFAULT_SETTINGS)
        window = (datetime(2025, 2, 1), datetime(2025, 3, 31))
        expected_df = intake.due_between(
            intake.read_submissions(warehouse.read("intake_forms")), *window
        )
        assert_same_rows(
            collect_as_dicts(parsed.due_between(*window)), collect_as_dicts(expected_df)
        )
        parsed.save()
        return parsed.newly_parsed()

    timestamps = [
        "1/2/2025",
        "2/5/2025",
        "3/3/2025",
        "2/13/2025",
        "2/14/2025",
        "2/15/2025",
        "2/16/2025",
    ]
    snapshots = [
        timestamps[:2],
        timestamps[:2],
        timestamps[:3],
        timestamps,
        ["3/1/2025", *timestamps[1:]],
    ]
    assert [
        run_parser(run_id, *snapshot) for run_id, snapshot in enumerate(snapshots)
    ] == [2, 0, 1, 7, 7]


def test_empty_incremental_window_skips_write(odd, tmp_path):
    result = load_work_orders(
        Warehouse(odd.spark, odd.folder, tmp_path), INCREMENTAL, datetime(2001, 1, 1)
    )
    assert result.status == SKIPPED
    assert not list(tmp_path.iterdir())


def test_load_fails_without_writing_on_empty_assets_or_corrupt_form_file(odd, tmp_path):
    no_assets_dir = write_tables(tmp_path / "bare", odd.tables | {"assets": []})
    with pytest.raises(EmptyTableError):
        load_work_orders(Warehouse(odd.spark, no_assets_dir, tmp_path / "out"))
    corrupt_dir = write_tables(tmp_path / "broken", odd.tables)
    (corrupt_dir / "intake_forms.parquet").write_text("cut off in transfer")
    with pytest.raises(Exception, match="intake_forms"):
        load_work_orders(Warehouse(odd.spark, corrupt_dir, tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_ids_stay_unique_when_per_millisecond_sequence_overflows(spark):
    visits_df = spark.range(4200).select(
        F.col("id").alias("row_id"),
        F.lit("2024-01-02").cast("timestamp_ntz").alias("created_at"),
        F.lit("VIN").alias("vehicle_vin"),
    )
    existing_ids = {"WO-362387865735169", "WO-362387865735168-4100"}
    stored_df = spark.createDataFrame(
        [(order_id,) for order_id in existing_ids], "order_id string"
    )
    rows = assign_order_ids(visits_df, stored_df).orderBy("row_id").collect()
    assert rows[0].order_id == "WO-362387865735168"
    assert [row.sequence for row in rows] == [0, *range(2, 4096)] + [None] * 105
    assert len({row.order_id for row in rows} - existing_ids) == 4200


def test_id_range_filter_is_pushed_down_to_scan(spark, tmp_path):
    in_range = [
        "WO-950",
        "WO-999-7",
        "WO-1000",
        "WO-1020",
        "WO-1020-12",
        "WO-1020\u3000",
        " WO-970",
        "\xa0WO-1001",
    ]
    excluded = ["WO-949", "WO-1021", "WO-5000", None]
    spark.createDataFrame(
        [(text,) for text in in_range + excluded], "order_id string"
    ).write.parquet(str(tmp_path / "ids"))
    filtered_df = spark.read.parquet(str(tmp_path / "ids")).filter(
        may_be_in_id_range(950, 1020)
    )
    assert {row.order_id for row in filtered_df.collect()} == set(in_range)
    assert (
        "PushedFilters: [Or(Or(And(GreaterThanOrEqual(order_id,WO-950)"
        in filtered_df._jdf.queryExecution().toString()
    )


def test_union_forms_allows_missing_columns(spark):
    sheets = {
        "S5": spark.createDataFrame(
            [(1, "b12x", "Ban, Rem")],
            "row_id long, plat_kendaraan_vin string, sparepart_h3 string",
        ),
        "S7": spark.createDataFrame([(1, "d 5")], "row_id long, plat_number string"),
    }
    rows = intake.harmonize(intake.union_forms(sheets)).orderBy("row_id").collect()
    assert [
        (row.vehicle_license_plate, row.item_name, row.created_at) for row in rows
    ] == [
        ("B 12 X", "Ban, Rem", None),
        ("D 5", None, None),
    ]
    assert rows[0].row_id != rows[1].row_id


def test_strict_complaint_matching_with_sentence_splitting(odd):
    settings = load_settings(
        matching={"strict_complaints": True, "split_sentences": True}
    )
    visits_df = odd.spark.createDataFrame(
        [(1, "Ban aus. Rem depan blong"), (2, "entah")],
        "row_id long, customer_problems string",
    )
    normalized_df = complaints.normalize(
        visits_df, read_table(odd.spark, odd.folder, "complaint_phrases"), settings
    )
    assert dict(normalized_df.select(visits_df.columns).collect()) == {
        1: "Semua Ban Aus/TWI, Rem Depan Blong",
        2: "",
    }


def test_phrase_at_end_of_long_fragment_matches_within_time_limit(odd):
    note = "depan aus rem lampu blong " * 800 + "rem depan blong"
    visits_df = odd.spark.createDataFrame(
        [(1, note)], "row_id long, customer_problems string"
    )
    start_time = datetime.now()
    (visit,) = complaints.normalize(
        visits_df, read_table(odd.spark, odd.folder, "complaint_phrases")
    ).collect()
    assert len(note) > 20_000 and visit.customer_problems == "Rem Depan Blong"
    assert datetime.now() - start_time < timedelta(minutes=1)


@pytest.mark.parametrize(
    ("closest", "winner"), [(False, "Rear Brake Pad"), (True, "Brake Pad")]
)
def test_token_match_selects_farthest_or_closest_name_per_setting(odd, closest, winner):
    parts_df = odd.spark.createDataFrame(
        [("brake", 1)], "mapped_name string, pieces long"
    )
    catalog_df = read_table(odd.spark, odd.folder, "part_catalog")
    settings = load_settings(matching={"closest_words": closest})
    assert (
        spares.match_canonical_names(parts_df, catalog_df, settings).first().part_name
        == winner
    )
