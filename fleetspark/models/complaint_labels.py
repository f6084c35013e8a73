"""Naive Bayes classifier that suggests a standard label for free-text complaints.

Each word contributes a whole-word feature with weight 1 and character trigrams that share a total weight
of 1, so a misspelled word retains much of its signal. Per-label frequencies are smoothed with the global
frequencies. A feature never seen with a label then adds exactly zero to that label's score, which keeps
the model and the join sparse.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.text import clean, find_all, words
from fleetspark.operators.keyed import lookup
from fleetspark.operators.lineage import materialize

# Smoothing weight of the per-label frequencies relative to the global frequencies.
OWN_WEIGHT = 20


def build_training_examples(phrases: DataFrame) -> DataFrame:
    """Return the manually labelled phrases as ``row_id``, ``text`` and ``label``."""
    return phrases.select(
        "row_id", F.lower(clean("phrase")).alias("text"), clean("label").alias("label")
    ).dropna()


@dataclass(frozen=True)
class LabelModel:
    """Fitted classifier holding an ``evidence`` score per feature and label, and a ``prior`` per label."""

    evidence: DataFrame
    priors: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> "LabelModel":
        training_df = materialize(training_df)
        total_count = training_df.agg(F.count("*")).scalar()
        label_counts = training_df.groupBy("label").agg(F.count("*").alias("of_label"))
        example_features = (
            _extract_features(training_df)
            .select("row_id", "label", "feature")
            .distinct()
        )
        joint_counts = example_features.groupBy("feature", "label").count()
        feature_counts = example_features.groupBy("feature").agg(
            F.count("*").alias("with_feature")
        )
        lift = (F.col("count") / F.col("of_label")) / (
            F.col("with_feature") / total_count
        )
        counts_df = joint_counts.join(label_counts, "label").join(
            feature_counts, "feature"
        )
        return cls(
            materialize(
                counts_df.select(
                    "feature", "label", F.log1p(lift * OWN_WEIGHT).alias("evidence")
                )
            ),
            label_counts.select(
                "label", (F.col("of_label") / total_count).alias("prior")
            ),
        )

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add ``label`` and ``confidence``; a ``text`` with no known features gets the most frequent label."""
        # Decimal sums do not depend on row order, so ties are broken deterministically.
        score = F.sum((F.col("weight") * F.col("evidence")).cast("decimal(8,6)")).cast(
            "double"
        )
        grouped = (
            _extract_features(texts.select("text").distinct())
            .join(self.evidence, "feature")
            .groupBy("text", "label")
        )
        ranking = F.sort_array(
            F.collect_list(F.struct((-F.col("score")).alias("cost"), "label"))
        )
        ranked_df = (
            grouped.agg(score.alias("score"))
            .groupBy("text")
            .agg(ranking.alias("ranking"))
        )

        best = F.get("ranking", 0)
        # Halve the scores because every word is counted twice: once whole and once as trigrams.
        normalizer = F.aggregate(
            "ranking", F.lit(0.0), lambda acc, x: acc + F.exp((best.cost - x.cost) / 2)
        )
        fallback = self.priors.agg(
            F.min_by(F.struct("label", "prior"), F.struct(-F.col("prior"), "label"))
        ).scalar()
        return lookup(texts, ranked_df, ["text"]).select(
            *texts.columns,
            F.coalesce(best.label, fallback["label"]).alias("label"),
            F.coalesce(1 / normalizer, fallback["prior"]).alias("confidence"),
        )

    def accuracy(self, holdout_df: DataFrame) -> DataFrame:
        """Return the number of holdout ``examples`` and the fraction classified correctly."""
        predictions = self.predict(holdout_df.withColumnRenamed("label", "truth"))
        is_correct = F.equal_null("label", "truth").cast("int")
        return predictions.agg(
            F.count("*").alias("examples"), F.avg(is_correct).alias("accuracy")
        )


def _extract_features(texts: DataFrame) -> DataFrame:
    """Return one row per ``feature`` of each distinct word in ``text``, with its ``weight``."""
    trigrams = find_all(F.concat(F.lit(" "), "word", F.lit(" ")), "(?s)(?=(...)).", 1)
    features = F.array_prepend(trigrams, F.concat(F.lit("\t"), "word"))
    return (
        texts.withColumn("word", F.explode(F.array_distinct(words("text"))))
        .withColumn("letters", F.length("word"))
        .select(
            *texts.columns, "letters", F.posexplode(features).alias("place", "feature")
        )
        .withColumn(
            "weight", F.when(F.col("place") == 0, 1.0).otherwise(1 / F.col("letters"))
        )
    )
