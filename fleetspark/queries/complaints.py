"""Queries for normalizing and analyzing rider complaints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.jobs.report import log_report
from fleetspark.models import complaint_labels
from fleetspark.operators.lineage import materialize
from fleetspark.plans import complaints
from fleetspark.queries.inputs import DataSource, read_order_texts, read_table


def complaint_dictionary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each canonical problem with its display name and known phrases."""
    return complaints.build_dictionary(read_table(spark, data, "complaint_phrases"))


def normalize_complaints(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each work order's complaint to canonical problem names, tolerating typos and differences in word order."""
    orders = read_order_texts(spark, data, "customer_problems")
    return complaints.normalize(
        orders, read_table(spark, data, "complaint_phrases"), settings
    ).drop("problems")


def complaint_matches(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split complaints into fragments and return the matched phrase and problem for each fragment."""
    orders = read_order_texts(spark, data, "customer_problems")
    return complaints.explain_matches(
        orders, read_table(spark, data, "complaint_phrases"), settings
    )


def recurring_issues(
    spark: SparkSession,
    data: DataSource,
    within_days: int = 30,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find vehicles where the same canonical problem recurred within ``within_days`` days."""
    orders = read_order_texts(
        spark, data, "vehicle_license_plate", "created_at", "customer_problems"
    )
    return complaints.find_recurring_problems(
        orders, read_table(spark, data, "complaint_phrases"), within_days, settings
    )


def approx_unknown_complaints(
    spark: SparkSession,
    data: DataSource,
    min_share: float = 0.002,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find the most frequent complaint phrases missing from the dictionary."""
    orders = read_order_texts(spark, data, "customer_problems")
    return complaints.find_frequent_unknown_phrases(
        orders, read_table(spark, data, "complaint_phrases"), min_share, settings
    )


def complaint_classifier(
    spark: SparkSession,
    data: DataSource,
    folds: int = 5,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict a label for each complaint fragment. One fold of the dictionary is held out to evaluate accuracy."""
    examples = complaint_labels.build_training_examples(
        read_table(spark, data, "complaint_phrases")
    )
    is_holdout = F.col("row_id") % folds == 0
    model = complaint_labels.LabelModel.fit(examples.filter(~is_holdout))
    log_report(
        "complaint_classifier",
        **model.accuracy(examples.filter(is_holdout)).first().asDict()
    )

    fragment_counts = materialize(
        complaints.count_fragments(
            read_order_texts(spark, data, "customer_problems"), settings
        )
    )
    return model.predict(
        fragment_counts.withColumnRenamed("fragment", "text")
    ).withColumnRenamed("text", "fragment")
