"""Tests for the output, idempotency and failure recovery of the ledger and sheet jobs."""

import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS
from fleetspark.functions.labels import PARTNER_USER
from fleetspark.jobs import chains, ledger, service_items, sheets, tracking
from fleetspark.jobs.report import DONE, SKIPPED, WARNING
from fleetspark.operators.keyed import conform
from fleetspark.operators.lineage import materialize
from fleetspark.operators.ordered import SLICE_ROWS_CONF, TASK_ROWS_CONF
from fleetspark.plans.history import HistoryFilter, Period
from fleetspark.plans.ledger import (
    UNIT_ID,
    deduplicate_and_count,
    explode_units,
    prepare_lines,
    with_normalized_odometer,
)
from fleetspark.plans.lines import SOURCES, standardize
from fleetspark.plans.sheets import apply_patches
from fleetspark.queries.history import history_search
from fleetspark.queries.tracking import tracking_stats
from fleetspark.sources.loading import LOAD_ID, ROW_DIGEST
from fleetspark.sources.schemas import SCHEMAS
from fleetspark.sources.warehouse import EmptyTableError, Warehouse
from tests.bruteforce.cells import groups, sort_rows
from tests.bruteforce.ledger import (
    ledger_full_rebuild,
    ledger_incremental_sync,
    ledger_reconcile_missing,
    apply_usage_backfill,
    warranty_coverage,
)
from tests.bruteforce.reports import tracking_status_upsert
from tests.bruteforce.spares import service_items_build
from tests.support import assert_same_rows, plans_run, collect_as_dicts, write_tables

COMPARED_COLUMNS = (*UNIT_ID, "odometer", "total_no", "yearly_no", "warranty_coverage")


@pytest.fixture
def warehouse(odd, tmp_path):
    return Warehouse(odd.spark, odd.folder, tmp_path)


def fail(*_):
    raise RuntimeError("the cluster went away")


def test_rebuild_writes_sorted_ledger_with_one_row_per_unit(odd, strained, tmp_path):
    warehouse = Warehouse(strained, odd.folder, tmp_path)
    result = ledger.rebuild(warehouse)
    files = sorted(warehouse.read(ledger.LEDGER_TABLE).inputFiles())
    units = [unit for file in files for unit in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert units == sort_rows(units, "created_at", "vehicle_plate", "total_no")
    assert [unit["log_id"] for unit in units] == list(range(1, result["units"] + 1))
    assert all(
        unit["quantity"] == 1 and unit["subtotal_price"] == unit["final_price"]
        for unit in units
    )
    assert {
        "warranty_status",
        "warranty_type",
        "covered_for",
        "limit_per_year",
    } <= units[0].keys()


def test_rebuild_explodes_large_quantity_into_units(odd, tmp_path):
    line = {
        "row_id": 1,
        "vehicle_license_plate": "B 1 A",
        "sku": "P-1",
        "qty": "25000.9",
    }
    input_dir = write_tables(
        tmp_path, odd.tables | {"service_items": [line], "part_usage": []}
    )
    warehouse = Warehouse(odd.spark, input_dir)
    ledger.rebuild(warehouse)
    rows = warehouse.read(ledger.LEDGER_TABLE).select("unit_no", "total_no").collect()
    assert sorted(map(tuple, rows)) == [
        (unit_no, unit_no) for unit_no in range(1, 25001)
    ]


@pytest.mark.parametrize("job", [ledger.rebuild, ledger.recalculate])
@pytest.mark.parametrize("master", ["assets", "part_catalog"])
def test_empty_master_table_fails_job_before_writing(odd, tmp_path, job, master):
    input_dir = write_tables(tmp_path / "in", odd.tables | {master: []})
    with pytest.raises(EmptyTableError, match=master):
        job(Warehouse(odd.spark, input_dir, tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "rule"),
    [
        (ledger.sync_new_lines, ledger_incremental_sync),
        (ledger.load_missing_orders, ledger_reconcile_missing),
    ],
)
def test_append_is_idempotent_and_preserves_existing_units(odd, warehouse, job, rule):
    first_run, rerun = job(warehouse), job(warehouse)
    ledger_df = warehouse.read(ledger.LEDGER_TABLE)
    expected = rule(odd.tables)
    assert (first_run["inserted_units"], rerun["inserted_units"]) == (len(expected), 0)
    assert_same_rows(
        collect_as_dicts(
            ledger_df.filter(F.isnotnull("row_id")).select(*COMPARED_COLUMNS)
        ),
        expected,
    )
    assert_same_rows(
        odd.tables["part_logs"], collect_as_dicts(ledger_df.filter(F.isnull("row_id")))
    )
    assert ledger_df.select("log_id").dropna().distinct().count() == ledger_df.count()


def test_recalculate_rerun_writes_only_units_affected_by_catalog_change(odd, warehouse):
    ledger.recalculate(warehouse)
    assert ledger.recalculate(warehouse)["written_units"] == 0

    updated_catalog_df = warehouse.read("part_catalog").withColumn(
        "warranty_months", F.lit("99")
    )
    warehouse.table("part_catalog").replace(updated_catalog_df)
    assert (
        0
        < ledger.recalculate(warehouse)["written_units"]
        < len(odd.tables["part_logs"])
    )
    expected = warranty_coverage(
        odd.tables | {"part_catalog": collect_as_dicts(updated_catalog_df)}
    )
    assert_same_rows(collect_as_dicts(warehouse.read(ledger.LEDGER_TABLE)), expected)


def test_merge_corrections_is_idempotent(odd, warehouse):
    as_of = datetime(2026, 7, 7)
    ledger.merge_corrections(warehouse, as_of)
    merged = collect_as_dicts(warehouse.read(ledger.LEDGER_TABLE))
    assert ledger.merge_corrections(warehouse, as_of)[0]["inserted"] == 0
    assert_same_rows(collect_as_dicts(warehouse.read(ledger.LEDGER_TABLE)), merged)
    assert merged[0].keys() == odd.tables["part_logs"][0].keys()


def test_partner_extract_drops_internal_columns_and_skips_empty_overwrite(warehouse):
    result = ledger.publish_partner_extract(warehouse)
    rows = collect_as_dicts(warehouse.read(ledger.PARTNER_EXTRACT_TABLE))
    assert rows == sort_rows(rows, "created_at", "vehicle_plate", "total_no")
    assert not {"source_system", "erp_product_id", "warranty_status"} & rows[0].keys()

    warehouse.table(ledger.LEDGER_TABLE).replace(
        warehouse.read(ledger.LEDGER_TABLE).withColumn("customer_type", F.lit("EKB"))
    )
    assert ledger.publish_partner_extract(warehouse).status == SKIPPED
    assert warehouse.read(ledger.PARTNER_EXTRACT_TABLE).count() == result["rows"] > 0


def test_rebuild_failure_aborts_refresh(odd, warehouse, monkeypatch):
    monkeypatch.setattr(ledger, "rebuild", fail)
    with pytest.raises(RuntimeError):
        chains.refresh_ledger(warehouse)
    assert not warehouse.table(ledger.PARTNER_EXTRACT_TABLE).exists()
    assert_same_rows(
        collect_as_dicts(warehouse.read("part_usage")), apply_usage_backfill(odd.tables)
    )


def test_partner_extract_failure_is_reported_as_warning(warehouse, monkeypatch):
    monkeypatch.setattr(ledger, "publish_partner_extract", fail)
    assert [result.status for result in chains.refresh_ledger(warehouse)] == [
        DONE,
        DONE,
        WARNING,
    ]
    assert "warranty_coverage" in warehouse.read(ledger.LEDGER_TABLE).columns


def test_nightly_pipeline_resumes_and_jobs_read_upstream_output(
    odd, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(service_items, "build_service_items", fail)
        chains.run_forms_to_ledger(warehouse, "night")
    assert [
        result.status for result in chains.run_forms_to_ledger(warehouse, "night")
    ] == [SKIPPED, DONE, DONE]

    tables = odd.tables | {
        name: collect_as_dicts(warehouse.read_declared(name))
        for name in ("work_orders", "service_items")
    }
    items_df = warehouse.read("service_items").withColumnRenamed(
        "order_number", "order_id"
    )
    assert_same_rows(
        collect_as_dicts(items_df.select("order_id", "sku", "warranty", "qty")),
        service_items_build(tables),
    )
    assert set(groups(tables["service_items"], ("item_type", "status"))) == {
        ("SPAREPART", "APPLIED")
    }
    assert {
        row.payer
        for row in warehouse.read(service_items.DETAILED_ITEMS_TABLE).collect()
    } == {"Operator", "Partner"}
    assert_same_rows(
        collect_as_dicts(warehouse.read(ledger.LEDGER_TABLE).select(*COMPARED_COLUMNS)),
        ledger_full_rebuild(tables),
    )


def test_load_exports_deduplicates_and_is_idempotent(odd, tmp_path):
    warehouse = Warehouse(odd.spark, odd.folder, tmp_path / "out")
    upload_dir = tmp_path / "upload"
    upload_dir.mkdir()
    (upload_dir / "week.csv").write_text(
        "sku,order_number,vehicle_license_plate,created_at,surplus\n"
        "T-1,WO-NEW,Q 1 Q,2/1/2026 9:00,x\n"
        "t-1, wo-new,Q 1 Q,1/1/2026 9:00,y\n"
    )
    first_run, rerun = (
        sheets.load_exports(warehouse, str(upload_dir)) for _ in range(2)
    )
    assert (first_run.figures, rerun.figures) == (
        {"appended": 1, "skipped": 1},
        {"appended": 0, "skipped": 2},
    )

    *existing_rows, new_row = sort_rows(
        collect_as_dicts(warehouse.read("part_usage")), "row_id"
    )
    assert_same_rows(existing_rows, odd.tables["part_usage"])
    assert (new_row["created_at"], new_row["bike_type"], new_row["delivery_date"]) == (
        "2026-01-01 09:00:00",
        "UNKNOWN",
        "2026-01-01",
    )


def test_dry_run_reports_same_counts_without_writing(warehouse, tmp_path):
    dry_run_counts = collect_as_dicts(
        sheets.reenrich(warehouse, ["service_items"], dry_run=True)
    )
    assert not list(tmp_path.iterdir())
    assert_same_rows(
        collect_as_dicts(sheets.reenrich(warehouse, ["service_items"])), dry_run_counts
    )
    assert [folder.name for folder in tmp_path.iterdir()] == ["service_items"]


def test_rejected_rows_keep_raw_values_and_counts_reconcile(odd, warehouse):
    first_run, rerun = (
        sheets.append_typed(warehouse, warehouse.read("part_usage")) for _ in range(2)
    )
    raw_by_id = {row["row_id"]: row for row in odd.tables["part_usage"]}
    assert rerun.figures == {"inserted": 0, "rejected": 0, "skipped": len(raw_by_id)}
    rejects = collect_as_dicts(
        warehouse.read("typed_usage_rejects").drop("reject_column", LOAD_ID, ROW_DIGEST)
    )
    assert first_run["inserted"] + first_run["rejected"] == len(raw_by_id)
    assert rejects and all(row == raw_by_id[row["row_id"]] for row in rejects)


def test_save_edits_is_idempotent(odd, warehouse):
    edits_df = warehouse.read("tracking_edits")
    older_df = edits_df.filter("year(edited_at) < 2025")
    newer_df = edits_df.filter("year(edited_at) >= 2025")
    written_counts = [
        tracking.save_edits(warehouse, df)["lines_written"]
        for df in (older_df, older_df, newer_df, newer_df, older_df)
    ]
    assert [count > 0 for count in written_counts] == [True, False, True, False, False]
    assert_same_rows(
        collect_as_dicts(warehouse.read(tracking.TRACKING_TABLE)),
        tracking_status_upsert(odd.tables),
    )


@pytest.mark.parametrize(
    "batch", ["-year(edited_at) % 2", "hash(edit_id) % 2", "int(is_primed <=> true)"]
)
def test_save_edits_result_is_independent_of_batching(odd, warehouse, batch):
    edits_df = warehouse.read("tracking_edits")
    for (batch_id,) in sorted(edits_df.selectExpr(batch).distinct().collect()):
        tracking.save_edits(warehouse, edits_df.filter(f"{batch} = {batch_id}"))
    assert_same_rows(
        collect_as_dicts(warehouse.read(tracking.TRACKING_TABLE)),
        tracking_status_upsert(odd.tables),
    )


def test_save_edits_recovers_from_partial_failure_and_stats_reflect_result(
    odd, warehouse, monkeypatch
):
    edits_df = warehouse.read("tracking_edits").filter("edit_id % 2 = 0")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(tracking.tracking, "apply_edits", fail)
        tracking.save_edits(warehouse, edits_df)
    tracking.save_edits(warehouse, edits_df)
    expected = list(
        tracking_status_upsert({"tracking_edits": collect_as_dicts(edits_df)})
    )
    assert tracking_stats(odd.spark, warehouse).first().tracked == len(expected)


def test_all_ledger_jobs_run_after_rebuild(odd, warehouse):
    def collect_decisions():
        units_df = ledger.read_ledger_with_decisions(warehouse).filter(
            F.isnotnull("row_id")
        )
        return collect_as_dicts(units_df.select(*COMPARED_COLUMNS))

    ledger.rebuild(warehouse)
    assert ledger.recalculate(warehouse)["written_units"] == 0
    assert ledger.load_missing_orders(warehouse)["inserted_units"] == 0
    merge_result, _ = ledger.merge_corrections(warehouse, datetime(2026, 7, 7))
    assert merge_result["updated"] > 0 and merge_result["inserted"] > 0
    assert_same_rows(collect_decisions(), ledger_full_rebuild(odd.tables))
    assert (
        ledger.read_ledger_with_decisions(warehouse)
        .filter(F.isnull("warranty_coverage"))
        .isEmpty()
    )

    assert ledger.sync_new_lines(warehouse)["inserted_units"] == 0
    assert ledger.load_missing_orders(warehouse)["inserted_units"] == 0
    assert ledger.recalculate(warehouse)["written_units"] >= merge_result["inserted"]
    assert warehouse.read(ledger.LEDGER_TABLE).count() == sum(
        merge_result.figures.values()
    )
    assert ledger.publish_partner_extract(warehouse)["rows"] > 0


def test_estimated_odometer_does_not_void_warranty(odd, tmp_path):
    line = {
        "vehicle_license_plate": "Q 1 Q",
        "sku": "K-1",
        "order_number": "1",
        "created_at": "2025-01-01",
    }
    tables = {
        "service_items": [line | {"row_id": 1, "odometer": "0"}],
        "assets": [{"row_id": 1, "plate": "Q 1 Q", "delivery_date": "2024-01-01"}],
        "part_catalog": [
            {
                "row_id": 1,
                "sku": "K-1",
                "warranty_type": "WARRANT",
                "warranty_km": "5000",
            }
        ],
    }
    warehouse = Warehouse(odd.spark, write_tables(tmp_path, tables))
    ledger.rebuild(warehouse)
    ledger.recalculate(warehouse)
    (unit,) = warehouse.read(ledger.LEDGER_TABLE).collect()
    assert (unit.odometer, unit.booked_odometer, unit.warranty_coverage) == (
        36600,
        0,
        "WARRANT",
    )


@pytest.mark.parametrize("job", [ledger.sync_new_lines, ledger.load_missing_orders])
def test_counts_new_order_on_loaded_booking_but_not_previously_dropped_duplicate(
    odd, tmp_path, job
):
    def make_line(row_id):
        booking = {
            "vehicle_license_plate": "Q 1 Q",
            "sku": "P-1",
            "created_at": f"2026-03-01 {row_id}:00",
        }
        return booking | {"row_id": row_id, "order_number": f"WO-{row_id}"}

    for run_id, row_ids in enumerate([(1, 2), (1, 2), (1, 2, 3)]):
        overrides = {
            "part_usage": list(map(make_line, row_ids)),
            "service_items": [],
            "part_logs": [],
        }
        warehouse = Warehouse(
            odd.spark,
            write_tables(tmp_path / str(run_id), odd.tables | overrides),
            tmp_path / "out",
        )
        job(warehouse)
    assert dict(
        warehouse.read(ledger.LEDGER_TABLE).select("order_number", "total_no").collect()
    ) == {"WO-1": 1, "WO-3": 2}


def test_initial_sync_scans_ledger_twice_and_date_filter_prunes_partitions(
    odd, warehouse, capsys
):
    with plans_run(odd.spark) as plans:
        ledger.sync_new_lines(warehouse)
    assert (
        sum(len(re.findall(r"Location: .*part_logs\.parquet", plan)) for plan in plans)
        == 2
    )

    history_search(
        odd.spark, warehouse, HistoryFilter(period=Period.month(2026, 2))
    ).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*>= 202602.*<= 202602", capsys.readouterr().out
    )


def test_nightly_pipeline_has_no_cartesian_products_or_python_udfs(odd, warehouse):
    with plans_run(odd.spark) as plans:
        chains.run_forms_to_ledger(warehouse, "night")
    assert len(plans) > 20 and not any(
        re.search("CartesianProduct|EvalPython|MapInArrow", plan) for plan in plans
    )


def test_large_quantity_line_is_exploded_and_written_by_multiple_tasks(odd, tmp_path):
    session = odd.spark.newSession()
    line = {"row_id": 1, "vehicle_license_plate": "B 1 A", "sku": "P-1"}
    session.conf.set(SLICE_ROWS_CONF, "30000")
    tables = odd.tables | {
        "service_items": [line | {"qty": "300000"}],
        "part_usage": [],
    }
    warehouse = Warehouse(session, write_tables(tmp_path, tables))
    ledger.rebuild(warehouse)
    units_df = warehouse.read(ledger.LEDGER_TABLE)
    assert len(units_df.inputFiles()) > 4
    assert (
        units_df.filter("unit_no = total_no AND total_no = log_id")
        .select("log_id")
        .distinct()
        .count()
        == 300_000
    )

    columns = {
        "source_system": "'s'",
        "row_id": 1,
        "kept": True,
        "units": 300_000,
        "final_price": 1,
    }
    columns |= {"total_no_before": 0, "yearly_no_before": 0}
    counted_df = session.range(1).selectExpr(
        *(f"{value} AS {name}" for name, value in columns.items())
    )
    assert (
        explode_units(counted_df).select(F.spark_partition_id()).distinct().count() > 4
    )


def test_load_exports_reports_skipped_file_names(odd, tmp_path):
    (tmp_path / "good.csv").write_text("sku,order_number\nT-1,WO-NEW\n")
    # Synthetic export containing one invalid UTF-8 byte.
    (tmp_path / "latin.csv").write_bytes(b"sku,order_number\nT-\xe9,WO-LOST\n")
    result = sheets.load_exports(
        Warehouse(odd.spark, odd.folder, tmp_path / "out"), str(tmp_path)
    )
    assert (result.status, result["appended"], result["skipped_files"]) == (
        WARNING,
        1,
        1,
    )
    assert "latin.csv is not UTF-8 text" in result.message


def test_service_item_aggregation_takes_first_non_null_value_per_column(odd, tmp_path):
    ts = datetime(2025, 3, 1, 9)
    base_order = {
        "row_id": 1,
        "order_id": "1",
        "item_name": "Mirror",
        "vehicle_license_plate": "Q 1 Q",
        "created_at": ts,
    }
    attributes = dict(
        odometer=1200,
        customer_type="DAX",
        service_location_name="Talvira",
        service_type="Walk-In",
    )
    attributes |= dict(
        completed_by="Sari",
        bike_type="H3",
        updated_at=ts,
        completed_at=ts,
        prize_finalized_at=ts,
    )
    tables = {
        "work_orders": [
            base_order,
            base_order | attributes | {"row_id": 2, "vehicle_license_plate": "Q 2 Q"},
        ],
        "assets": [{"row_id": 1, "plate": "Q 2 Q", "delivery_date": "2024-09-01"}],
        "part_catalog": [
            {
                "row_id": 1,
                "part_name": "Mirror",
                "sku": "M-1",
                "base_price": "5",
                "landed_price": "3",
            }
        ],
    }
    warehouse = Warehouse(odd.spark, write_tables(tmp_path, tables))
    service_items.build_service_items(warehouse)
    (line,) = collect_as_dicts(warehouse.read("service_items"))
    assert (
        line
        | attributes
        | dict(vehicle_license_plate="Q 1 Q", created_at=ts, qty=2, old_price=3)
        == line
    )
    assert str(line["delivery_date"]) == "2024-09-01"


def test_deduplicate_and_count_partitions_stay_below_task_row_target(odd):
    session = odd.spark.newSession()
    for conf_key in (SLICE_ROWS_CONF, TASK_ROWS_CONF):
        session.conf.set(conf_key, "2000")
    raw_df = session.range(20_000).selectExpr(
        "id AS row_id", "string(id div 10) AS vehicle_license_plate"
    )
    typed_df = standardize(*(conform(raw_df, SCHEMAS[name]) for name in SOURCES))
    prepared_df = materialize(
        prepare_lines(
            typed_df,
            *map(Warehouse(session, odd.folder).read, ("assets", "part_catalog")),
        )
    )
    tasks_df = materialize(
        deduplicate_and_count(prepared_df).withColumn("task", F.spark_partition_id())
    )
    partition_sizes = [size for _, size in tasks_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 2000


def test_odometer_normalization_avoids_full_shuffle_with_few_estimates(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")
    lines_df = session.range(20_000).selectExpr(
        "id",
        "if(id % 2000 = 1, NULL, string(id)) AS order_number",
        "string(id div 10) AS vehicle_plate",
        "timestamp_seconds(id * 86400)::timestamp_ntz AS created_at",
        "date(NULL) AS delivery_date",
        "if(id % 1000 = 1, 0L, 500L) AS odometer",
    )
    normalized_df = with_normalized_odometer(lines_df, ["id"])
    normalized_df.explain()
    assert "- Exchange " not in capsys.readouterr().out
    estimated_df = normalized_df.filter("normalized_odometer != odometer").select(
        "id", "normalized_odometer"
    )
    assert dict(estimated_df.collect()) == dict.fromkeys(
        range(1, 20_000, 1000), 500 + DEFAULT_SETTINGS.mileage.zero_fill
    )


def test_single_and_multi_unit_service_items_aggregate_with_null_sku(
    strained, odd, tmp_path
):
    base_order = {"item_name": "Mirror", "created_at": datetime(2025, 3, 1, 9)}
    orders = [
        base_order
        | dict(row_id=i, order_id=str(i // 2), vehicle_license_plate=f"Q {i} Q")
        for i in (1, 2, 3)
    ]
    catalog = [{"row_id": 1, "part_name": "Mirror", "base_price": "5"}]
    warehouse = Warehouse(
        strained,
        write_tables(
            tmp_path, odd.tables | dict(work_orders=orders, part_catalog=catalog)
        ),
    )
    service_items.build_service_items(warehouse)
    items_df = warehouse.read("service_items").select(
        "order_number", "sku", "qty", "subtotal_price", "replacement_nos"
    )
    assert sorted(items_df.collect()) == [
        ("0", None, 1, 5, "1"),
        ("1", None, 2, 10, "1,1"),
    ]


def test_apply_patches_parallelism_scales_with_row_count(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_CONF, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sheet_df = session.range(30_000).selectExpr("id AS row_id", "'H1' AS bike_type")
    patches_df = session.range(0, 30_000, 3).selectExpr(
        "id AS row_id", "'bike_type' AS column_name", "'H3' AS new_value"
    )
    patched_rows = (
        apply_patches(sheet_df, patches_df, ["bike_type"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in patched_rows) == [
        (row_id, "H1" if row_id % 3 else "H3") for row_id in range(30_000)
    ]
    assert max(Counter(row.task for row in patched_rows).values()) < 2000


def test_partner_extract_sort_parallelism_scales_with_row_count(odd, tmp_path):
    session = odd.spark.newSession()
    session.conf.set(TASK_ROWS_CONF, "1000")
    warehouse = Warehouse(session, odd.folder, tmp_path)
    units_df = session.range(30_000).selectExpr(
        "id AS log_id",
        "timestamp_seconds(30000 - id)::timestamp_ntz AS created_at",
        f"'{PARTNER_USER}' AS customer_category",
        "'WARRANT' AS warranty_coverage",
    )
    warehouse.table(ledger.LEDGER_TABLE).replace(
        conform(units_df, ledger.read_ledger_with_decisions(warehouse).schema)
    )
    ledger.publish_partner_extract(warehouse)
    paths = sorted(warehouse.read(ledger.PARTNER_EXTRACT_TABLE).inputFiles())
    ids_per_file = [
        pq.read_table(path, columns=["log_id"])["log_id"].to_pylist() for path in paths
    ]
    assert [log_id for log_ids in ids_per_file for log_id in log_ids] == list(
        reversed(range(30_000))
    )
    assert max(map(len, ids_per_file)) < 2000


def test_rebuild_materializes_intermediates_without_dictionary_encoding_or_statistics(
    warehouse, monkeypatch
):
    column_chunks = []

    def spy_materialize(df, **options):
        materialized_df = materialize(df, **options)
        for path in materialized_df.inputFiles():
            for row_group in pq.read_metadata(path).to_dict()["row_groups"]:
                column_chunks.extend(row_group["columns"])
        return materialized_df

    monkeypatch.setattr(ledger, "materialize", spy_materialize)
    ledger.rebuild(warehouse)
    assert column_chunks and not any(
        chunk["has_dictionary_page"] for chunk in column_chunks
    )
    assert not any(
        chunk["statistics"] and chunk["statistics"]["has_min_max"]
        for chunk in column_chunks
    )
