"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the previous stage's output, and the input table directory. All stages
except the last preserve the input schema. Each stage handles nulls, empty tables and duplicate rows as
documented by its underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetspark.llm import jaccard, mixing, quality, secret_scan
from fleetspark.llm.frames import scratch_steps, stores_result
from fleetspark.llm.packing import pack
from fleetspark.llm.queries import MAX_PADDING, SEQUENCE_TOKENS, SOURCE_WEIGHTS, read
from fleetspark.llm.tokens import Vocabulary, tokenize_and_split


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or score far worse than trusted documents in the same language."""
    trusted_ids = quality.get_trusted_ids(read(spark, sf_dir, "labels"))
    return quality.filter_accepted(docs, quality.classify(docs, trusted_ids))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    settings = jaccard.JoinSettings(words=5, percent=80, count_links=False)
    return jaccard.deduplicate_by_class(docs, jaccard.similar_documents(docs, settings))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords with a placeholder. No documents are dropped."""
    return secret_scan.redact(docs, secret_scan.learn_dictionary(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep the original id."""
    return mixing.apply_mix_plan(
        mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack ``docs``, returning one row per chunk with its token ids, sequence and offset."""
    return pack(
        tokenize_and_split(docs, Vocabulary.word_bpe(), SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
        max_padding=MAX_PADDING,
    )


STAGES = [
    ("quality_classifier", drop_poor_text),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_steps() as materialize:
        for _, stage in upstream_stages:
            docs = stores_result(stage)(spark, docs, sf_dir)
        return materialize(final_stage(spark, docs, sf_dir))
