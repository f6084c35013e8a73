"""Build order lines with prices, replacement numbers and warranty labels from the spare parts named in work orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions import labels
from fleetspark.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from fleetspark.functions.text import translate
from fleetspark.functions.times import elapsed_months
from fleetspark.operators.keyed import lookup, union_by_name
from fleetspark.operators.lineage import materialize
from fleetspark.operators.ordered import (
    SLICE_COLUMN,
    KeyedOrder,
    row_number,
    time_order,
)
from fleetspark.plans.assets import with_asset_columns
from fleetspark.plans.catalog import products_by_name

# Vehicle age in months to assume when the actual age is unknown.
DEFAULT_AGE_MONTHS = 6

OPERATOR, PARTNER = "Operator", "Partner"

_LINE_KEY = ("order_id", "sku", "warranty")
# For each of these columns, an order line takes the first non-null value among its items.
_DETAIL_COLUMNS = (
    "vehicle_license_plate",
    "item_name",
    "erp_product_id",
    "service_type",
    "service_location_name",
    "completed_by",
    "bike_type",
    "customer_type",
    "delivery_date",
    "odometer",
    "created_at",
    "updated_at",
    "completed_at",
    "prize_finalized_at",
    "base_price",
    "landed_price",
)


def with_warranty_labels(
    items: DataFrame, history: KeyedOrder, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``age_months``, ``replacement_no`` (per part and year of vehicle age), ``warranty`` and ``payer``.

    ``items`` must include ``delivery_date`` and the catalog's warranty terms. This applies the service counter's
    rules, which differ from the ledger's: a package must explicitly list the customer class, and a warranty
    expires at the start of its last month.
    """
    months = F.ifnull(
        elapsed_months("delivery_date", "created_at"), F.lit(DEFAULT_AGE_MONTHS)
    )
    with_age = items.withColumn("age_months", F.greatest(months, F.lit(0))).withColumns(
        {
            "_spare": F.coalesce("sku", "item_name"),
            "_year": F.floor(F.col("age_months") / 12),
        }
    )
    numbered = history.scan(
        with_age, ["_spare", "_year"], replacement_no=row_number()
    ).drop("_spare", "_year")

    warranty_type = F.upper("warranty_type")
    yearly_limit = F.col("limit_per_year")
    is_eligible = F.upper("covered_for").contains(
        labels.classify_work_order_customer("customer_type", settings.customers)
    )
    in_warranty_period = F.col("age_months") < F.col("warranty_months")
    warranty = (
        F.when(
            is_eligible
            & ((yearly_limit == 0) | (yearly_limit >= F.col("replacement_no"))),
            labels.PACKAGE_SERVICE,
        )
        .when(
            warranty_type.isin(labels.WARRANT, labels.WARRANTY) & in_warranty_period,
            labels.WARRANTY,
        )
        .when(warranty_type == labels.INSURANCE, labels.INSURANCE)
        .otherwise(labels.NOT_COVERED)
    )
    payer = F.when(
        F.col("warranty").isin(labels.PACKAGE_SERVICE, labels.WARRANTY), OPERATOR
    ).otherwise(PARTNER)
    return numbered.withColumn("warranty", warranty).withColumn("payer", payer)


def item_history_order(items: DataFrame, id_columns: Sequence[str]) -> KeyedOrder:
    return time_order(items, ["vehicle_license_plate"], id_columns)


def with_delivery_date(items: DataFrame, assets: DataFrame) -> DataFrame:
    """Overwrite ``delivery_date`` with the asset's value and add the vehicle's ``owner``."""
    joined = with_asset_columns(
        items.drop("delivery_date"),
        assets,
        "vehicle_license_plate",
        "delivery_date",
        "owner",
    )
    return joined.withColumnsRenamed(
        {"asset_delivery_date": "delivery_date", "asset_owner": "owner"}
    )


def build_detailed_items(
    named_parts: DataFrame,
    catalog: DataFrame,
    assets: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one priced and labelled row per recognised part, deduplicating parts repeated within an order."""
    recognised = named_parts.filter(F.isnull("ignore_reason")).drop("ignore_reason")
    history = item_history_order(recognised, ["row_id", "position"])
    priced = with_delivery_date(
        lookup(recognised, products_by_name(catalog), ["part_name"]), assets
    )
    ranked = history.scan(
        history.partition(priced), ["order_id", "part_name"], _mention=row_number()
    )
    labelled = with_warranty_labels(
        ranked.filter(F.col("_mention") == 1), history, settings
    ).drop("_mention", SLICE_COLUMN)
    return labelled.withColumns(
        {
            "quantity": translate(F.col("part_name"), settings.spares.set_sizes, 1),
            "location_category": labels.location_category(
                "service_location_name", settings.sites
            ),
        }
    )


def aggregate_order_lines(detailed_items: DataFrame) -> DataFrame:
    """Aggregate items into one line per order, SKU and warranty label, summing quantity and price.

    ``replacement_nos`` lists one number per item; an order has at most one item per part and vehicle.
    Aggregating the detail columns is expensive, so only lines with multiple items are grouped. ``detailed_items``
    is read several times and should be a stored table.
    """
    multi_item_keys = materialize(
        detailed_items.groupBy(*_LINE_KEY)
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    single_items, items_to_group = (
        lookup(detailed_items, multi_item_keys, _LINE_KEY, how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    amount = F.col("base_price") * F.col("quantity")
    single_item_lines = single_items.select(
        *_LINE_KEY,
        *_DETAIL_COLUMNS,
        F.col("quantity").alias("qty"),
        F.zeroifnull(amount).cast(MONEY_TOTAL_TYPE).alias("subtotal_price"),
        F.col("replacement_no").cast("string").alias("replacement_nos"),
    )
    sort_key = F.struct(F.isnull("created_at"), "created_at", "row_id", "position")
    replacement_numbers = F.sort_array(
        F.collect_list(F.struct(sort_key, "replacement_no"))
    ).replacement_no
    multi_item_lines = items_to_group.groupBy(*_LINE_KEY).agg(
        *(
            F.min_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
            for name in _DETAIL_COLUMNS
        ),
        F.sum("quantity").alias("qty"),
        sum_money(amount).alias("subtotal_price"),
        F.array_join(replacement_numbers.cast("array<string>"), ",").alias(
            "replacement_nos"
        ),
    )
    return (
        union_by_name([single_item_lines, multi_item_lines])
        .withColumnRenamed("landed_price", "old_price")
        .withColumns(
            {
                "final_price": F.col("base_price"),
                "item_type": F.lit("SPAREPART"),
                "status": F.lit("APPLIED"),
            }
        )
    )
