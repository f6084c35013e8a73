"""Price and warranty lookups in the part catalog. Duplicate SKUs or part names resolve to their first row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.numbers import currency, number, parse_integer
from fleetspark.functions.text import clean, clean_columns
from fleetspark.operators.keyed import first_per_key, lookup

WARRANTY_LIMIT_COLUMNS = ("limit_per_year", "warranty_months", "warranty_km")
WARRANTY_TERM_COLUMNS = ("warranty_type", "covered_for", *WARRANTY_LIMIT_COLUMNS)


def with_warranty_terms(
    rows: DataFrame, catalog: DataFrame, **derived_columns: Column
) -> DataFrame:
    """Add or overwrite the ``WARRANTY_TERM_COLUMNS`` for each row's SKU. Missing limits default to 0.

    ``derived_columns`` are computed from the terms once per SKU and are null for unknown SKUs.
    """
    terms = _deduplicate_catalog(catalog, "sku", *_parse_warranty_terms()).withColumns(
        derived_columns
    )
    return lookup(
        rows.drop(*WARRANTY_TERM_COLUMNS), terms, {"sku": clean("sku")}
    ).fillna(0, list(WARRANTY_LIMIT_COLUMNS))


def with_landed_price(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the ``landed_price`` for each row's SKU, or null if the SKU is unknown."""
    prices = _deduplicate_catalog(
        catalog, "sku", number("landed_price").alias("landed_price")
    )
    return lookup(rows, prices, {"sku": clean("sku")})


def products_by_name(catalog: DataFrame) -> DataFrame:
    """Return the SKU, product details, prices and warranty terms for each canonical ``part_name``."""
    price_columns = [
        currency(name).alias(name)
        for name in ("cost_price", "base_price", "landed_price")
    ]
    product_columns = [
        clean("product_name").alias("item_name"),
        *clean_columns("sku", "erp_product_id"),
    ]
    return _deduplicate_catalog(
        catalog, "part_name", *product_columns, *price_columns, *_parse_warranty_terms()
    )


def _parse_warranty_terms() -> list[Column]:
    return [
        *clean_columns("warranty_type", "covered_for"),
        *(parse_integer(name).alias(name) for name in WARRANTY_LIMIT_COLUMNS),
    ]


def _deduplicate_catalog(catalog: DataFrame, key: str, *columns: Column) -> DataFrame:
    rows = catalog.select("row_id", *clean_columns(key), *columns).filter(
        F.isnotnull(key)
    )
    return first_per_key(rows, [key], ["row_id"]).drop("row_id")
