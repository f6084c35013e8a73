"""Lookup joins, deduplication and upserts by key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetspark.functions.text import ColumnOrName, all_of
from fleetspark.operators.lineage import materialize
from fleetspark.operators.parallel import is_broadcastable, is_small

UPDATED = "updated"
INSERTED = "inserted"
KEPT = "kept"

# Key column names, or a mapping from key name to column expression.
Keys = Sequence[str] | Mapping[str, Column]

# Maximum number of values in a pushed-down IN filter.
_MAX_PUSHDOWN_VALUES = 2000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with unique keys, adding the table's non-key columns.

    ``on`` lists join keys present on both sides, or maps the table's key columns to expressions over ``rows``.
    ``how`` may also be ``inner``, ``left_semi`` or ``left_anti``.

    No broadcast hint is set: Spark broadcasts the table if it is small enough, and otherwise shuffles
    and splits hot keys with the AQE skew join. Spark skips that optimization when an adjacent aggregation
    or window shares the join's partitioning. A null-safe comparison hashes differently from the plain
    key, so the partitioning is never shared and skew handling is always available.
    """
    key_exprs = _as_expressions(on)
    left_keys = {name: f"_probe_{name}" for name in key_exprs}
    right_keys = {name: f"_key_{name}" for name in key_exprs}
    right_df = (
        table if nulls_match else table.dropna(subset=list(key_exprs))
    ).withColumnsRenamed(right_keys)
    join_condition = all_of(
        F.equal_null(left_keys[name], right_keys[name]) for name in key_exprs
    )
    left_df = rows.withColumns(
        {left_keys[name]: expr for name, expr in key_exprs.items()}
    )
    return left_df.join(right_df, join_condition, how).drop(
        *left_keys.values(), *right_keys.values()
    )


def distinct_keys(rows: DataFrame, keys: Keys) -> DataFrame:
    return rows.select(
        [key.alias(name) for name, key in _as_expressions(keys).items()]
    ).distinct()


def prefilter_by_keys(stored: DataFrame, batch: DataFrame, keys: Keys) -> DataFrame:
    """Return a superset of the ``stored`` rows whose key occurs in ``batch``, using null-safe equality.

    A nightly batch has few keys, so Spark broadcasts them and the stored table is scanned but never
    shuffled. A small table is not worth filtering and is returned unchanged.
    """
    if is_small(stored):
        return stored
    return lookup(
        stored,
        materialize(distinct_keys(batch, keys)),
        keys,
        "left_semi",
        nulls_match=True,
    )


def prefilter_with_pushdown(
    stored: DataFrame, batch: DataFrame, column: str, nulls_match: bool = False
) -> DataFrame:
    """Return a superset of the ``stored`` rows whose ``column`` value occurs in ``batch``, using predicate pushdown.

    A small set of values is pushed down as an IN filter, so Bloom filters and statistics can skip most row
    groups. For larger sets, a range filter is pushed down and followed by a semi join. A table that is small
    enough to broadcast is returned unchanged.
    """
    if is_broadcastable(stored):
        return stored
    values_df = materialize(distinct_keys(batch, [column]))
    values = [
        value
        for (value,) in values_df.orderBy(column)
        .limit(_MAX_PUSHDOWN_VALUES + 1)
        .collect()
    ]
    non_null_values = [value for value in values if value is not None]
    is_null_match = F.isnull(column) & F.lit(nulls_match and None in values)
    if len(values) <= _MAX_PUSHDOWN_VALUES:
        return stored.filter(F.col(column).isin(non_null_values) | is_null_match)
    in_range = F.col(column).between(
        non_null_values[0], values_df.agg(F.max(column)).first()[0]
    )
    return lookup(
        stored.filter(in_range | is_null_match),
        values_df,
        [column],
        "left_semi",
        nulls_match,
    )


def anti_join_stored(
    batch: DataFrame, stored: DataFrame, keys: Keys, nulls_match: bool = False
) -> DataFrame:
    """Return the ``batch`` rows whose key does not exist in ``stored``."""
    return lookup(
        batch,
        distinct_keys(prefilter_by_keys(stored, batch, keys), keys),
        keys,
        "left_anti",
        nulls_match,
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate to the first row per key (nulls sort first), with partial aggregation before the shuffle."""
    return _pick_per_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate to the last row per key (nulls sort first)."""
    return _pick_per_key(rows, keys, order, F.max_by)


def most_frequent(rows: DataFrame, keys: Sequence[str], **columns: str) -> DataFrame:
    """Return each key's row ``count`` and the most frequent non-null value of each given column.

    The columns must have the same type. Ties resolve to the smallest value. Unlike ``mode``, this never
    holds all of a key's values in memory.
    """
    unpivoted_df = rows.select(
        *keys, F.posexplode(F.array(*columns.values())).alias("_column", "_value")
    )
    value_counts = unpivoted_df.groupBy(*keys, "_column", "_value").count()
    sort_key = F.struct(F.isnull("_value"), -F.col("count"), "_value")
    return value_counts.groupBy(*keys).agg(
        F.sum(F.when(F.col("_column") == 0, F.col("count"))).alias("count"),
        *(
            F.min(F.when(F.col("_column") == i, sort_key))["_value"].alias(name)
            for i, name in enumerate(columns)
        ),
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert ``incoming``, which must have unique keys, into ``stored`` and add an ``action`` column.

    Every matched stored row has its ``update_columns`` (default: all incoming non-key columns) overwritten,
    even with nulls. New keys are inserted with nulls in any missing columns. A left join and an anti join
    replace a full outer join, which Spark can neither broadcast nor split for skew.
    """
    columns = (
        [name for name in incoming.columns if name not in keys]
        if update_columns is None
        else update_columns
    )
    is_matched = F.col("_incoming").isNotNull()
    updates = {
        name: F.when(is_matched, F.col("_incoming")[name]).otherwise(F.col(name))
        for name in columns
    }
    existing_df = (
        lookup(
            stored, incoming.select(*keys, F.struct(*columns).alias("_incoming")), keys
        )
        .withColumns(updates | {"action": F.when(is_matched, UPDATED).otherwise(KEPT)})
        .drop("_incoming")
    )
    inserts_df = conform(anti_join_stored(incoming, stored, keys), stored.schema)
    return existing_df.unionByName(inserts_df.withColumn("action", F.lit(INSERTED)))


def with_missing_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed null column for each ``schema`` field missing from ``rows``."""
    existing_columns = set(rows.columns)
    return rows.withColumns(
        {
            field.name: F.lit(None).cast(field.dataType)
            for field in schema
            if field.name not in existing_columns
        }
    )


def conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``rows`` to ``schema``, dropping extra columns and filling missing ones with nulls."""
    padded_df = with_missing_columns(rows, schema)
    data_types = {field.name: field.dataType for field in padded_df.schema}
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in schema
        if field.dataType != data_types[field.name]
    }
    return padded_df.withColumns(casts).select(schema.names)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _as_expressions(keys: Keys) -> Mapping[str, Column]:
    return keys if isinstance(keys, Mapping) else {name: F.col(name) for name in keys}


def _pick_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], agg_fn
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_fn(F.struct(*value_columns), F.struct(*order)).alias("_picked")
    )
    return deduplicated_df.select(*keys, "_picked.*")
