"""Queries that map free-text part mentions on work orders to canonical catalog names."""

from pyspark.sql import DataFrame, SparkSession

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.plans import spares
from fleetspark.queries.inputs import DataSource, read_order_texts, read_table


def explode_item_list(spark: SparkSession, data: DataSource) -> DataFrame:
    """Explode each work order's free-text item list into one row per part mention."""
    return _read_part_mentions(spark, data, "order_id").select(
        "row_id", "position", "order_id", "piece"
    )


def map_parts_by_regex(spark: SparkSession, data: DataSource) -> DataFrame:
    """Map each part mention to a name using the catalog's regex rules for that bike."""
    mapped = spares.map_part_mentions(
        _read_part_mentions(spark, data), read_table(spark, data, "part_catalog")
    )
    return mapped.select("row_id", "position", "piece", "mapped_name", "rule_id")


def catalog_rule_usage(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the part mentions mapped by each catalog rule, to identify invalid or unused rules."""
    return spares.summarize_rule_usage(
        _read_part_mentions(spark, data), read_table(spark, data, "part_catalog")
    )


def fuzzy_match_parts(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the canonical part and match method for each distinct mapped name."""
    catalog = read_table(spark, data, "part_catalog")
    return spares.match_canonical_names(
        spares.map_part_spellings(_read_part_mentions(spark, data), catalog),
        catalog,
        settings,
    )


def ignored_parts_report(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mentions dropped because they are unrecognized or do not refer to a part."""
    mentions = _read_part_mentions(
        spark, data, "order_id", "vehicle_license_plate", "created_at"
    )
    return spares.get_ignored_mentions(
        spares.resolve_part_names(
            mentions, read_table(spark, data, "part_catalog"), settings
        )
    )


def _read_part_mentions(
    spark: SparkSession, data: DataSource, *columns: str
) -> DataFrame:
    return spares.explode_pieces(
        read_order_texts(spark, data, "item_name", "color", "bike_type", *columns)
    )
