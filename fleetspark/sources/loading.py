"""Idempotent appends and type validation that separates out rejected rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    VarcharType,
)

from fleetspark.functions.text import (
    ColumnOrName,
    clean,
    clean_if_matches,
    case_when,
    is_blank,
    normalize_key,
)
from fleetspark.functions.times import parse_date, parse_time
from fleetspark.operators.keyed import (
    conform,
    first_per_key,
    lookup,
    prefilter_with_pushdown,
)
from fleetspark.operators.lineage import materialize
from fleetspark.sources.derived import FILE, catch_up, build_lookup_layout
from fleetspark.sources.tables import Table

# Metadata columns: the load that ingested a row, and a hash of the row's raw values.
LOAD_ID, ROW_DIGEST = "load_id", "row_digest"


def append_new_keys(
    table: Table, rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Append and return the first row for each key not yet in the table, ordered by ``order_by``.

    Key matching ignores case and surrounding whitespace. Rows are conformed to the table's schema,
    or the table is created if it does not exist. The append is idempotent.

    Normalized keys are stored in an index beside the table, which also picks up changes from other writes. It has
    Bloom filters on the first key, which should be the most selective, so a small batch reads very little of it.
    """
    normalized_keys = {f"_loose_{key}": normalize_key(key) for key in keys}
    leading_key = next(iter(normalized_keys))
    index_table = Table(
        table.spark,
        f"{table.folder}/_index_{'_'.join(keys)}",
        layout=build_lookup_layout(leading_key),
    )

    def refresh_key_index() -> DataFrame:
        return catch_up(
            index_table,
            [table],
            lambda df: df.withColumns(normalized_keys).select(FILE, *normalized_keys),
        ).read()

    new_df = materialize(
        first_per_key(
            rows.withColumns(normalized_keys), list(normalized_keys), order_by
        )
    )
    if (existing_df := table.read_if_exists()) is not None:
        existing_keys_df = (
            prefilter_with_pushdown(refresh_key_index(), new_df, leading_key)
            .select(*normalized_keys)
            .distinct()
        )
        new_df = lookup(new_df, existing_keys_df, list(normalized_keys), "left_anti")
    new_df = new_df.drop(*normalized_keys).orderBy(*order_by)
    appended_df = table.append(
        new_df if existing_df is None else conform(new_df, existing_df.schema),
        in_order=True,
    )
    refresh_key_index()
    return appended_df


def prepare_load(
    sheet_df: DataFrame, name: str | None = None
) -> tuple[DataFrame, str, int]:
    """Return the sheet with a ``ROW_DIGEST`` column, the load name and the row count.

    The name defaults to a digest of all rows that is independent of row and column order.
    """
    hashed_df = sheet_df.withColumn(
        ROW_DIGEST, F.xxhash64(F.to_json(F.struct(sorted(sheet_df.columns))))
    )
    row_count, digest_sum = hashed_df.agg(
        F.count("*"), F.sum(F.col(ROW_DIGEST).cast("decimal(28,0)"))
    ).first()
    return (
        hashed_df,
        name or f"{row_count}-{int(digest_sum or 0) % 2**64:016x}",
        row_count,
    )


def append_load(table: Table, rows: DataFrame, name: str) -> int:
    """Append the rows from ``prepare_load`` that this load has not already written, and return their count.

    Each file holds a single load, so footer statistics let the scan skip all other loads.
    """
    dedup_keys = ["row_id", ROW_DIGEST]
    if table.exists() and LOAD_ID in (existing_df := table.read()).columns:
        loaded_keys_df = materialize(
            existing_df.filter(F.col(LOAD_ID) == name).select(*dedup_keys)
        )
        rows = lookup(rows, loaded_keys_df, dedup_keys, "left_anti", nulls_match=True)
    return table.append(rows.withColumn(LOAD_ID, F.lit(name))).count()


def split_valid_and_rejected(
    sheet_df: DataFrame, column_types: Mapping[str, DataType]
) -> tuple[DataFrame, DataFrame]:
    """Split a sheet of strings into valid rows, cleaned and cast to ``column_types``, and rejected rows.

    Rejected rows keep their raw values, and ``reject_column`` names the first invalid column. Nulls are
    valid for every type, and oversized values are rejected rather than truncated.
    """
    cleaned_cols = {
        name: clean(name)
        for name, dtype in sheet_df.dtypes
        if dtype == "string" and name not in column_types
    }
    typed_cols = {
        name: _strict_cast(name, dtype) for name, dtype in column_types.items()
    }
    reject_col = case_when(
        (value.isNull() & ~is_blank(name), name) for name, value in typed_cols.items()
    )
    rejected_df = sheet_df.filter(reject_col.isNotNull()).withColumn(
        "reject_column", reject_col
    )
    return (
        sheet_df.filter(reject_col.isNull()).withColumns(cleaned_cols | typed_cols),
        rejected_df,
    )


def _strict_cast(column: str, dtype: DataType) -> Column:
    """Cast a raw string column to ``dtype``, returning null for malformed or out-of-range values."""
    match dtype:
        case VarcharType(length=length):
            return clean_if_matches(column, rf".{{0,{length - 1}}}\S")
        case TimestampNTZType():
            return parse_time(column)
        case DateType():
            return parse_date(column)
        case DecimalType(precision=precision, scale=scale):
            return clean_if_matches(
                column, rf"-?[0-9]{{1,{precision - scale}}}(?:\.[0-9]+)?"
            ).try_cast(dtype)
        case IntegralType():
            return clean_if_matches(column, "-?[0-9]+").try_cast(dtype)
    return clean(column).try_cast(dtype)
