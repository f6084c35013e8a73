"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.ordered import KeyedOrder, group_sum, row_number


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    ids: Sequence[str],
    **probabilities: float
) -> DataFrame:
    """Return one row per key with its non-null ``count`` and each named quantile, linearly interpolated.

    Spark's built-in ``percentile`` holds all of a group's values in memory. This instead ranks them with
    a skew-resistant window and keeps only the two values on either side of each quantile.
    """
    non_null_df = rows.dropna(subset=[column])
    ranked_df = KeyedOrder(non_null_df, keys, [column], ids).scan(
        non_null_df, _rank=row_number(), _size=group_sum(F.lit(1))
    )
    index = F.col("_rank") - 1
    value = F.col(column).cast("double")
    quantiles = []
    for name, probability in probabilities.items():
        target_index = (F.col("_size") - 1) * float(probability)
        lower = F.max(F.when(index == F.floor(target_index), value))
        upper = F.max(F.when(index == F.ceil(target_index), value))
        quantiles.append(
            (lower + (upper - lower) * F.max(target_index % 1)).alias(name)
        )
    return ranked_df.groupBy(*keys).agg(F.count("*").alias("count"), *quantiles)
