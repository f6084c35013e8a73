"""Fill missing vehicle details (customer type, model, delivery date) in the line sheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.labels import UNKNOWN
from fleetspark.functions.text import clean, case_when, is_blank
from fleetspark.functions.times import truncate_to_date, parse_date, parse_time
from fleetspark.operators.ordered import (
    KeyedOrder,
    required_sort_partitions,
    time_order,
)
from fleetspark.operators.parallel import is_broadcastable
from fleetspark.plans.assets import (
    VEHICLE_DETAILS,
    parse_sheet_value,
    with_asset_columns,
)

_PLATE_COLUMN = "vehicle_license_plate"


def enrich_upload(upload: DataFrame, assets: DataFrame) -> DataFrame:
    """Fill each uploaded line's missing details from its asset, then the vehicle's other lines, then a placeholder.

    Timestamps and dates are parsed and the plate is cleaned; other cells are unchanged.
    """
    lines = upload.withColumns(
        {_PLATE_COLUMN: clean(_PLATE_COLUMN), "created_at": parse_time("created_at")}
    )
    enriched = with_asset_columns(
        lines, assets, _PLATE_COLUMN, *VEHICLE_DETAILS
    ).withColumns(
        {
            name: F.coalesce(parse_sheet_value(name), f"asset_{name}")
            for name in VEHICLE_DETAILS
        }
    )
    filled = time_order(lines, [_PLATE_COLUMN], ["row_id"]).fill(
        enriched, VEHICLE_DETAILS
    )
    return filled.withColumns(
        {
            name: F.coalesce(name, _placeholder(name, truncate_to_date("created_at")))
            for name in VEHICLE_DETAILS
        }
    ).drop(*(f"asset_{name}" for name in VEHICLE_DETAILS))


def build_missing_cell_patches(sheet: DataFrame, assets: DataFrame) -> DataFrame:
    """Return one patch (``row_id``, ``column_name``, ``new_value``, ``origin``) per blank or placeholder cell.

    Placeholders count as missing, so late-arriving assets are picked up. Until then, their patches repeat
    the current value; ``changes`` is true only for patches that modify a cell.
    """
    service_day = F.col("service_day")
    parsed = sheet.select(
        "row_id",
        clean(_PLATE_COLUMN).alias(_PLATE_COLUMN),
        parse_date("created_at").alias("service_day"),
        *(parse_sheet_value(name).alias(f"own_{name}") for name in VEHICLE_DETAILS),
        F.struct(*VEHICLE_DETAILS).alias("raw"),
    )

    def nullify_placeholder(name: str, source: str) -> Column:
        value = F.col(f"{source}_{name}")
        if name != "delivery_date":
            return F.when(F.upper(value) != UNKNOWN, value)
        return F.nullif(value, service_day) if source == "own" else value

    enriched = with_asset_columns(
        parsed, assets, _PLATE_COLUMN, *VEHICLE_DETAILS
    ).withColumns(
        {
            f"{source}_{name}": nullify_placeholder(name, source)
            for name in VEHICLE_DETAILS
            for source in ("own", "asset")
        }
    )
    enriched = enriched.withColumns(
        {name: F.coalesce(f"own_{name}", f"asset_{name}") for name in VEHICLE_DETAILS}
    )
    filled = KeyedOrder(parsed, [_PLATE_COLUMN], [], ["row_id"]).fill(
        enriched, VEHICLE_DETAILS
    )

    def build_patch(name: str) -> Column:
        value = F.when(
            F.isnull(f"own_{name}"), F.coalesce(name, _placeholder(name, service_day))
        ).cast("string")
        origin = case_when(
            [(F.isnotnull(f"asset_{name}"), "asset"), (F.isnotnull(name), "history")],
            "fallback",
        )
        is_changed = (~F.equal_null(value, f"raw.{name}")).alias("changes")
        return F.struct(
            F.lit(name).alias("column_name"),
            value.alias("new_value"),
            origin.alias("origin"),
            is_changed,
        )

    return filled.select(
        "row_id", F.inline(F.array(*map(build_patch, VEHICLE_DETAILS)))
    ).dropna(subset=["new_value"])


def apply_patches(
    sheet: DataFrame, patches: DataFrame, columns: Sequence[str] = VEHICLE_DETAILS
) -> DataFrame:
    """Overwrite the patched cells of the sheet, leaving all other cells unchanged.

    If the patches are too large to broadcast, the join sorts full sheet rows, so both sides are
    repartitioned to give that sort enough tasks.
    """
    if not is_broadcastable(patches) and (
        num_partitions := required_sort_partitions(sheet.sparkSession, sheet.count())
    ):
        sheet, patches = (
            df.repartition(num_partitions, "row_id") for df in (sheet, patches)
        )
    patches_by_row = patches.groupBy("row_id").agg(
        *(
            F.max(F.when(F.col("column_name") == name, F.col("new_value"))).alias(
                f"_new_{name}"
            )
            for name in columns
        )
    )
    joined = sheet.join(patches_by_row, "row_id", "left")
    return joined.withColumns(
        {name: F.coalesce(f"_new_{name}", name) for name in columns}
    ).select(sheet.columns)


def fill_blanks_from_assets(sheet: DataFrame, assets: DataFrame) -> DataFrame:
    """Fill the sheet's blank vehicle details from the asset list, leaving all other cells unchanged."""
    filled_columns = {
        name: F.coalesce(
            F.when(is_blank(name), F.col(f"asset_{name}").cast("string")), name
        )
        for name in VEHICLE_DETAILS
    }
    return (
        with_asset_columns(sheet, assets, _PLATE_COLUMN, *VEHICLE_DETAILS)
        .withColumns(filled_columns)
        .select(sheet.columns)
    )


def profile_missing_values(
    sheet: DataFrame, columns: Sequence[str] = VEHICLE_DETAILS
) -> DataFrame:
    """Return ``total_rows`` and the ``missing`` cell count for each ``column_name``, computed in a single scan."""
    dtypes = dict(sheet.dtypes)
    missing_counts = [
        F.count_if(
            is_blank(name) if dtypes[name] == "string" else F.isnull(name)
        ).alias(name)
        for name in columns
    ]
    counts = sheet.agg(F.count("*").alias("total_rows"), *missing_counts)
    profile = counts.unpivot("total_rows", list(columns), "column_name", "missing")
    return profile.select("column_name", "total_rows", "missing")


def _placeholder(name: str, service_day: Column) -> Column:
    return service_day if name == "delivery_date" else F.lit(UNKNOWN)
