"""Vehicle attribute lookups and detection of conflicting registrations in the asset list.

The list grows with the fleet and may contain duplicate plates or VINs, so every lookup first
deduplicates it on the join key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.plates import plate_key, standard_plate
from fleetspark.functions.text import ColumnOrName, clean, clean_columns, is_blank
from fleetspark.functions.times import parse_date
from fleetspark.operators.components import connected_components
from fleetspark.operators.keyed import first_per_key, lookup
from fleetspark.operators.lineage import materialize
from fleetspark.operators.parallel import is_broadcastable

VEHICLE_DETAILS = ("customer_type", "bike_type", "delivery_date")


def parse_sheet_value(name: str) -> Column:
    """Parse a spreadsheet column: ``delivery_date`` as a date, anything else as cleaned text."""
    return parse_date(name) if name == "delivery_date" else clean(name)


def deduplicate_vehicles(assets: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``plate_key``, with the given columns from its first registration."""
    parsed_columns = [parse_sheet_value(name).alias(name) for name in columns]
    keyed_assets = assets.select(
        "row_id", plate_key("plate").alias("plate_key"), *parsed_columns
    )
    return first_per_key(
        keyed_assets.dropna(subset=["plate_key"]), ["plate_key"], ["row_id"]
    ).drop("row_id")


def with_asset_columns(
    df: DataFrame, assets: DataFrame, plate: ColumnOrName, *columns: str
) -> DataFrame:
    """Look up each row's vehicle by plate and add the given columns as ``asset_<column>``."""
    details = deduplicate_vehicles(assets, *columns).withColumnsRenamed(
        {name: f"asset_{name}" for name in columns}
    )
    return lookup(df, details, {"plate_key": plate_key(plate)})


def fill_from_asset(
    df: DataFrame, assets: DataFrame, plate: ColumnOrName, column: str
) -> DataFrame:
    """Fill nulls in ``column`` from the matching vehicle in the asset list.

    Most rows already have a value, so they bypass the join when the asset list is too large to broadcast.
    """
    is_missing = F.isnull(column)
    asset_values = deduplicate_vehicles(assets, column).withColumnRenamed(
        column, "_listed"
    )

    def fill_nulls(subset: DataFrame) -> DataFrame:
        joined = lookup(
            subset, asset_values, {"plate_key": F.when(is_missing, plate_key(plate))}
        )
        return joined.withColumn(column, F.coalesce(column, "_listed")).drop("_listed")

    return (
        fill_nulls(df)
        if is_broadcastable(asset_values)
        else df.filter(~is_missing).union(fill_nulls(df.filter(is_missing)))
    )


def get_known_plates(assets: DataFrame) -> DataFrame:
    """Return each standardised plate that has a VIN, with details from its last registration with a VIN.

    ``listed_at`` is the ``row_id`` of the first such registration, used to break ties between equally similar plates.
    """
    details = F.struct(
        clean("vin").alias("vehicle_vin"),
        clean("engine_no").alias("vehicle_engine"),
        *clean_columns("color", "bike_type", "customer_type"),
    )
    return (
        assets.filter(~is_blank("vin"))
        .groupBy(standard_plate("plate").alias("known_plate"))
        .agg(
            F.min("row_id").alias("listed_at"),
            F.max_by(details, "row_id").alias("details"),
        )
        .dropna(subset=["known_plate"])
        .select("known_plate", "listed_at", "details.*")
    )


def get_delivery_dates(assets: DataFrame) -> DataFrame:
    """Return the first parseable ``delivery_date`` for each ``vehicle_vin``."""
    parsed = assets.select(
        "row_id",
        clean("vin").alias("vehicle_vin"),
        parse_date("delivery_date").alias("date"),
    )
    return (
        parsed.dropna()
        .groupBy("vehicle_vin")
        .agg(F.min_by("date", "row_id").alias("delivery_date"))
    )


def build_identity_groups(assets: DataFrame) -> DataFrame:
    """Group registrations into connected components linked by a shared plate, VIN or engine number."""
    identifier_columns = ["plate", "vin", "engine_no"]
    registrations = assets.select(
        "row_id",
        plate_key("plate").alias("plate"),
        F.upper(clean("vin")).alias("vin"),
        F.upper(clean("engine_no")).alias("engine_no"),
    )
    # Link each row to the first row with the same identifier, which connects them without generating all pairs.
    identifiers = registrations.unpivot(
        "row_id", identifier_columns, "kind", "mark"
    ).dropna()
    first_rows = identifiers.groupBy("kind", "mark").agg(
        F.min("row_id").alias("first_row")
    )
    components = connected_components(
        lookup(identifiers, first_rows, ["kind", "mark"]).select("row_id", "first_row")
    )

    grouped = materialize(
        lookup(registrations, components, {"node": F.col("row_id")}).select(
            "row_id",
            "plate",
            "vin",
            F.coalesce("component", "row_id").alias("group_id"),
        )
    )
    group_counts = grouped.groupBy("group_id").agg(
        F.count("*").alias("group_rows"),
        F.count_distinct("plate").alias("plates"),
        F.count_distinct("vin").alias("vins"),
    )
    return lookup(
        grouped.select("row_id", "group_id"), group_counts, ["group_id"]
    ).withColumn("needs_review", F.greatest("plates", "vins") > 1)
