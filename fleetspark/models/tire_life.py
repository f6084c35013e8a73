"""Predict the lifetime in kilometres of a newly fitted tire.

The model uses medians because they minimize absolute error. The median of each SKU and cohort pair is
shrunk towards a prior: the SKU median times the cohort's wear factor. Shrinkage is stronger for pairs
with few examples, so an unseen pair still gets a reasonable estimate.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.keyed import lookup
from fleetspark.operators.lineage import materialize

# Lifetimes outside this range are reading errors. It also limits the distinct values a median keeps in memory.
PLAUSIBLE_KM_RANGE = (1_000, 60_000)

# Pseudo-count of the prior: with this many examples, a pair's median and the prior have equal weight.
PRIOR_EXAMPLES = 5


def build_training_examples(lifetimes: DataFrame) -> DataFrame:
    """Return the timestamped, plausible lifetimes of tires that were themselves fitted as replacements."""
    is_valid = (
        (F.col("replacement_no") > 1)
        & F.isnotnull("created_at")
        & F.col("life_km").between(*PLAUSIBLE_KM_RANGE)
    )
    return lifetimes.filter(is_valid).select(
        "log_id", "sku", "cohort", "life_km", "created_at"
    )


@dataclass(frozen=True)
class TireLifeModel:
    """Median tire lifetimes per SKU and cohort, per SKU (null cohort) and overall (both null)."""

    medians: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> "TireLifeModel":
        rollup_df = training_df.rollup("sku", "cohort").agg(
            F.median("life_km").alias("km"), F.count("*").alias("examples")
        )
        return cls(materialize(rollup_df))

    def predict(self, tires: DataFrame) -> DataFrame:
        """Add ``predicted_km`` and, for comparison, the unsmoothed median as ``baseline_km``."""
        global_median = self.medians.filter(F.isnull("sku")).select("km").scalar()
        sku_medians = self.medians.filter(F.isnull("cohort")).select(
            "sku", F.col("km").alias("sku_km")
        )
        pair_medians = self.medians.filter(F.isnotnull("cohort"))
        weight = F.zeroifnull("examples")
        km = F.col("km")
        sku_km = F.col("sku_km")
        wear_factors = (
            lookup(pair_medians, sku_medians, ["sku"])
            .groupBy("cohort")
            .agg((F.sum(weight * km) / F.sum(weight * sku_km)).alias("wear"))
        )

        prior = F.coalesce(sku_km, global_median) * F.ifnull("wear", F.lit(1.0))
        smoothed_km = (weight * F.zeroifnull(km) + prior * PRIOR_EXAMPLES) / (
            weight + PRIOR_EXAMPLES
        )
        enriched_df = lookup(
            lookup(
                lookup(tires, pair_medians, ["sku", "cohort"]), sku_medians, ["sku"]
            ),
            wear_factors,
            ["cohort"],
        )
        return enriched_df.select(
            *tires.columns,
            smoothed_km.alias("predicted_km"),
            F.coalesce(km, global_median).alias("baseline_km"),
        )


def compute_error_metrics(predictions: DataFrame) -> DataFrame:
    """Return the prediction count and the mean absolute error of the model and the baseline."""
    return predictions.agg(
        F.count("*").alias("examples"),
        F.avg(F.abs(F.col("predicted_km") - F.col("life_km"))).alias("mae_km"),
        F.avg(F.abs(F.col("baseline_km") - F.col("life_km"))).alias("baseline_mae_km"),
    )
