"""Wear and reliability queries: part lifetimes and replacement frequency."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.times import timestamp_literal
from fleetspark.jobs.report import log_report
from fleetspark.models import tire_life
from fleetspark.operators.lineage import materialize
from fleetspark.plans import defects, wear
from fleetspark.plans.history import UNFILTERED, HistoryFilter, Period
from fleetspark.queries.inputs import (
    DataSource,
    read_pruned_ledger,
    read_filtered_units,
    read_table,
    read_work_orders,
)
from fleetspark.session import create_scratch_dir
from fleetspark.sources.csv import CsvSnapshot

_LIFETIME_COLUMNS = (
    "log_id",
    "vehicle_plate",
    "sku",
    "cohort",
    "replacement_no",
    "baseline_km",
    "life_km",
    "life_months",
    "final_price",
)
_DOWNLOAD_ONLY_COLUMNS = ("item_name", "created_at", "delivery_date", "odometer")


def tire_lifetime(
    spark: SparkSession,
    data: DataSource,
    criteria: HistoryFilter = UNFILTERED,
    item_pattern: str | None = None,
    whole_histories: bool = False,
    download: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each replaced tire's lifetime in months and kilometres, and write it as CSV to ``download``.

    Filtered-out tires are not used as baselines, so the first lifetime in a period is measured from
    delivery. With ``whole_histories``, the filters are applied after the lifetimes are computed.
    """
    if whole_histories:
        coverage_filter = HistoryFilter(warranty_coverage=criteria.warranty_coverage)
        lifetimes = wear.compute_part_lifetimes(
            read_pruned_ledger(spark, data, coverage_filter, settings),
            item_pattern,
            settings,
        )
        lifetimes = criteria.apply(lifetimes, settings)
    else:
        lifetimes = wear.compute_part_lifetimes(
            read_filtered_units(spark, data, criteria, settings), item_pattern, settings
        )
    export_df = materialize(
        lifetimes.select(*_LIFETIME_COLUMNS, *_DOWNLOAD_ONLY_COLUMNS)
    )
    snapshot = CsvSnapshot(spark, download or create_scratch_dir(spark, "download"))
    output_dir = snapshot.write(
        export_df.orderBy("vehicle_plate", "replacement_no", "log_id")
    )
    log_report("tire_lifetime", message=f"CSV files are in {output_dir}")
    return export_df.select(*_LIFETIME_COLUMNS)


def tire_life_summary(
    spark: SparkSession,
    data: DataSource,
    criteria: HistoryFilter = UNFILTERED,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the tire replacement count, mean lifetime and mean price."""
    return wear.summarize_lifetimes(
        _read_tire_lifetimes(spark, data, criteria, settings)
    )


def tire_cohort_metrics(
    spark: SparkSession,
    data: DataSource,
    criteria: HistoryFilter = UNFILTERED,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate tire lifetime and price by replacement number and cohort (fleet partner or other customers)."""
    return wear.summarize_lifetimes_by_cohort(
        _read_tire_lifetimes(spark, data, criteria, settings)
    )


def tire_cohort_pivot(
    spark: SparkSession,
    data: DataSource,
    criteria: HistoryFilter = UNFILTERED,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Pivot the tire metrics to compare the two cohorts side by side."""
    return wear.pivot_cohort_metrics(
        tire_cohort_metrics(spark, data, criteria, settings), settings
    )


def tire_life_model(
    spark: SparkSession,
    data: DataSource,
    trained_until: datetime = datetime(2025, 10, 1),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict lifetimes for tires replaced since ``trained_until``, and log the model and baseline errors."""
    examples = materialize(
        tire_life.build_training_examples(
            _read_tire_lifetimes(spark, data, UNFILTERED, settings)
        )
    )
    in_training_set = F.col("created_at") < timestamp_literal(trained_until)
    model = tire_life.TireLifeModel.fit(examples.filter(in_training_set))
    predictions = materialize(
        model.predict(examples.filter(~in_training_set).drop("created_at"))
    )
    log_report(
        "tire_life_model",
        **tire_life.compute_error_metrics(predictions).first().asDict(),
    )
    return predictions.drop("baseline_km")


def approx_part_life_quantiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute approximate quantiles of kilometres between replacements for each part."""
    return wear.compute_lifetime_quantiles(read_table(spark, data, "part_logs"))


def approx_vehicles_affected(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the approximate distinct count of vehicles that needed each part, per month and overall."""
    return wear.estimate_affected_vehicles(read_table(spark, data, "part_logs"))


def defect_pareto(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank parts by replacement frequency."""
    return wear.compute_defect_pareto(read_table(spark, data, "part_logs"))


def defect_signals(
    spark: SparkSession,
    data: DataSource,
    period: Period = Period(date(2024, 1, 1), date(2025, 12, 31)),
) -> DataFrame:
    """Detect parts replaced more often than expected for vehicle age, per model and quarterly delivery batch."""
    return defects.detect_defect_signals(
        read_table(spark, data, "part_logs"), read_table(spark, data, "assets"), period
    )


def mean_time_between_failures(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the days between workshop visits for each vehicle."""
    return wear.compute_days_between_visits(
        read_work_orders(spark, data, "vehicle_license_plate", "created_at")
    )


def _read_tire_lifetimes(
    spark: SparkSession, data: DataSource, criteria: HistoryFilter, settings: Settings
) -> DataFrame:
    return wear.compute_part_lifetimes(
        read_filtered_units(spark, data, criteria, settings), settings=settings
    )
