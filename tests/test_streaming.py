"""Test that streaming results match batch results across micro-batches, restarts and a mid-batch crash."""

import shutil
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException

from fleetspark.operators.keyed import union_by_name
from fleetspark.plans.ledger import UNIT_ID
from fleetspark.sources.warehouse import Warehouse
from fleetspark.streaming import intake, ledger, odometer, quotas, roadside, usage
from fleetspark.streaming.landing import LandingZone
from tests.bruteforce.cells import sort_rows
from tests.bruteforce.forms import stream_intake_quarantine
from tests.bruteforce.ledger import (
    stream_ledger_sync,
    stream_quota_usage,
    stream_usage_dedup,
)
from tests.bruteforce.orders import stream_odometer_alerts
from tests.bruteforce.reports import stream_roadside_sla
from tests.support import assert_same_rows, collect_as_dicts, write_rows


@dataclass(frozen=True)
class StreamingCase:
    start: Callable
    tables: tuple[str, ...]
    read: Callable
    rule: Callable
    in_order: bool = False


CASES = {
    "ledger": StreamingCase(
        ledger.start_ledger_sync,
        ("service_items", "part_usage"),
        lambda warehouse: ledger.read_live_ledger(warehouse).select(
            *UNIT_ID,
            "customer_type",
            "bike_type",
            "old_price",
            "odometer",
            "total_no",
            "yearly_no",
            "warranty_coverage",
        ),
        stream_ledger_sync,
    ),
    "usage": StreamingCase(
        usage.start_usage_dedup,
        ("part_usage",),
        lambda warehouse: warehouse.read(usage.DISTINCT_USAGE).select(
            "order_key", "sku_key", "row_id", "final_price"
        ),
        stream_usage_dedup,
        in_order=True,
    ),
    "intake": StreamingCase(
        intake.start_intake_screening,
        ("intake_forms",),
        lambda warehouse: union_by_name(
            map(warehouse.read, (intake.ACCEPTED, intake.QUARANTINE))
        ).select(
            "row_id",
            "event_at",
            "vehicle_license_plate",
            "vehicle_vin",
            "reject_reason",
        ),
        stream_intake_quarantine,
    ),
    "quotas": StreamingCase(
        quotas.start_quota_usage,
        ("part_logs",),
        lambda warehouse: warehouse.read(quotas.QUOTA_USAGE),
        stream_quota_usage,
    ),
    "odometer": StreamingCase(
        odometer.start_odometer_alerts,
        ("work_orders",),
        lambda warehouse: warehouse.read(odometer.ALERTS),
        stream_odometer_alerts,
        in_order=True,
    ),
    "roadside": StreamingCase(
        roadside.start_roadside_sla,
        ("roadside_calls",),
        lambda warehouse: warehouse.read(roadside.ROADSIDE_SLA),
        stream_roadside_sla,
    ),
}


class CrashingWarehouse(Warehouse):
    """Warehouse that fails after publishing its first write, before the stream commits the batch to its checkpoint."""

    def table(self, name, layout=None):
        table = super().table(name, layout)
        publish = table._publish

        def publish_and_crash(*args):
            publish(*args)
            raise RuntimeError("the cluster went away")

        table._publish = publish_and_crash
        return table


def run_with_restarts(case, dataset, folder):
    """Stream the input tables in three batches and return the output rows. The second batch crashes and is replayed."""
    landing = LandingZone(str(folder / "landing"), files_per_batch=1)
    warehouse_args = (dataset.spark, dataset.folder, folder / "warehouse")

    def write_batch(start_pct, end_pct):
        for name in case.tables:
            rows = (
                sort_rows(dataset.tables[name], "row_id")
                if case.in_order
                else dataset.tables[name]
            )
            batch = rows[len(rows) * start_pct // 100 : len(rows) * end_pct // 100]
            write_rows(folder / "landing" / name / f"{start_pct}.parquet", name, batch)

    write_batch(0, 45)
    case.start(Warehouse(*warehouse_args), landing).awaitTermination()
    write_batch(45, 98)
    with pytest.raises(StreamingQueryException, match="went away"):
        case.start(CrashingWarehouse(*warehouse_args), landing).awaitTermination()
    write_batch(98, 100)
    case.start(Warehouse(*warehouse_args), landing).awaitTermination()
    return collect_as_dicts(case.read(Warehouse(*warehouse_args)))


@pytest.fixture(scope="module")
def runs(odd, tmp_path_factory):
    with ThreadPoolExecutor(len(CASES)) as pool:
        yield {
            name: pool.submit(
                run_with_restarts, case, odd, tmp_path_factory.mktemp(name)
            )
            for name, case in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_final_stream_output_matches_batch_reference(odd, runs, name):
    assert_same_rows(runs[name].result(), CASES[name].rule(odd.tables))


def test_new_checkpoint_on_existing_table_is_rejected(odd, tmp_path):
    write_rows(
        tmp_path / "landing" / "part_logs" / "all.parquet",
        "part_logs",
        odd.tables["part_logs"],
    )
    landing = LandingZone(str(tmp_path / "landing"))
    quotas.start_quota_usage(
        Warehouse(odd.spark, odd.folder, tmp_path / "first"), landing
    ).awaitTermination()
    shutil.copytree(
        tmp_path / "first" / quotas.QUOTA_USAGE,
        tmp_path / "second" / quotas.QUOTA_USAGE,
    )
    with pytest.raises(StreamingQueryException, match="ForeignStreamError"):
        quotas.start_quota_usage(
            Warehouse(odd.spark, odd.folder, tmp_path / "second"), landing
        ).awaitTermination()
