"""Job that builds the service-item sheet from the stored work orders."""

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.text import clean_string_columns, is_blank
from fleetspark.jobs.report import JobReport, log_report
from fleetspark.jobs.work_orders import WORK_ORDERS_TABLE
from fleetspark.operators.lineage import materialize, temporary_steps
from fleetspark.operators.ordered import KeyedOrder, row_number
from fleetspark.operators.parallel import run_concurrently, repartition_if_small
from fleetspark.plans import service_items, spares
from fleetspark.plans.lines import SERVICE_ITEMS
from fleetspark.sources.warehouse import Warehouse

DETAILED_ITEMS_TABLE = "service_items_detailed"
IGNORED_ITEMS_TABLE = "service_items_ignored"


@temporary_steps()
def build_service_items(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> JobReport:
    """Overwrite the service-item sheet, its per-piece detail table and the table of ignored pieces."""
    catalog = warehouse.read("part_catalog")
    assets = warehouse.read("assets")
    orders_df = clean_string_columns(
        repartition_if_small(
            warehouse.read_declared(WORK_ORDERS_TABLE).filter(~is_blank("order_id"))
        )
    )
    orders_df = orders_df.drop(
        "customer_problems",
        "action_description",
        "customer_name",
        "driver_category",
        "total_price",
    )
    resolved_df = spares.resolve_part_names(
        materialize(spares.explode_pieces(orders_df), wide=True), catalog, settings
    )

    detailed_df, ignored_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(DETAILED_ITEMS_TABLE).replace(
            service_items.build_detailed_items(resolved_df, catalog, assets, settings)
        ),
        lambda: warehouse.table(IGNORED_ITEMS_TABLE)
        .replace(spares.get_ignored_mentions(resolved_df))
        .count(),
    )
    lines_df = materialize(
        service_items.aggregate_order_lines(detailed_df).withColumnRenamed(
            "order_id", "order_number"
        ),
        wide=True,
    )
    time_order = KeyedOrder(
        lines_df, [], ["created_at"], ["order_number", "sku", "warranty"]
    )
    written_df = warehouse.table(SERVICE_ITEMS).replace(
        time_order.scan(lines_df, row_id=row_number())
    )
    return log_report(
        SERVICE_ITEMS,
        pieces=detailed_df.count(),
        ignored=ignored_count,
        lines=written_df.count(),
    )
