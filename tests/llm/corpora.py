"""Synthetic documents and vectors, and pure-Python reference implementations shared across tests."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = [
    f"w{index}" + "é" * (index % 7 == 0) + "long" * (index % 11 == 0) * 3
    for index in range(400)
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row row_key node size count draw slice before weight copies target shard trusted kept spans n id".split()

EDGE_CASE_TEXTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (904, "no\u00a0break\u2003spaces \x1c stay \x00 inside 😀 words"),
    (905, "x" * 70_000),
    (None, "a row without an id"),
    (-5, "a negative id"),
]

EDGE_CASE_VECTORS = [
    (900, None),
    (901, []),
    (902, [0.0] * 16),
    (903, [float("nan")] + [1.0] * 15),
    (904, [float("-inf")] + [1.0] * 15),
    (905, [None] + [1.0] * 15),
]


def generate_words(rng: random.Random, length: int) -> list[str]:
    return rng.choices(
        VOCABULARY, [1 / rank for rank in range(1, len(VOCABULARY) + 1)], k=length
    )


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = rng.choice(VOCABULARY)
    return edited_words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame with at most two partitions and extra columns that collide with internal column names.

    Missing trailing values in a row become null.
    """
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return (
        spark.createDataFrame(arrow_table)
        .coalesce(2)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def brute_force_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's ID, its degree and the smallest ID in its connected component."""
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if has_edge(i, j):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            merged = components[i] | components[j]
            for node in merged:
                components[node] = merged
    min_ids = [
        min((ids[node] for node in nodes if ids[node] is not None), default=None)
        for nodes in components
    ]
    return list(zip(ids, degrees, min_ids))
