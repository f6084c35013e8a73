"""Resample sources to match target weights, with a cap on the number of epochs per source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm import frames
from fleetspark.llm.frames import (
    compute_slice_offsets,
    store,
    with_running_total,
    wrap_rows,
)
from fleetspark.llm.words import first_words, word_count
from fleetspark.operators.keyed import lookup
from fleetspark.operators.ordered import KeyedOrder, row_number
from fleetspark.operators.parallel import estimated_bytes

# Broadcast the per-source table up to this materialized size to avoid shuffling the documents.
_BROADCAST_BYTES = 4 << 20


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = store(docs.select(F.col("source").cast("string")).distinct())
    ranked = KeyedOrder(sources, [], [], ["source"]).scan(sources, rank=row_number())
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
            "weight"
        ),
    )


def allocate_capped_targets(
    sources: DataFrame, size_ratio: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column that splits ``size_ratio`` times the total ``source_size`` in proportion to ``weight``.

    Each target is capped at ``max_epochs`` times the source's size. The excess is redistributed by weight until
    no source exceeds its cap. If every source is capped, the targets sum to less than the requested total.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * scale
        totals = [
            F.sum("source_size") * size_ratio
            - F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ]
        num_capped, remaining, uncapped_weight = sources.agg(
            F.count_if(is_capped), *totals
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = max(scale, remaining / uncapped_weight)
        prev_num_capped = num_capped


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    exact: bool = False,
) -> DataFrame:
    """Compute the ``copies`` of each document needed to meet the word targets from ``allocate_capped_targets``.

    ``weights`` has one row per ``source`` with its ``weight``; missing sources get zero weight. Every document is
    repeated once per full epoch of its source. The fractional epoch is sampled in a seeded random order for as
    long as that brings the total closer to the target, so a source is off by at most half a document. That error
    can be significant for a source with a few long documents. With ``exact``, the document that reaches the
    target is truncated, so every source meets its target to the nearest word.

    Returns the document as the struct ``row``, then ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target``, ``copies`` (including any partial copy) and the number of words ``taken``. Null is treated as a
    regular source. A text that is null or has no words gets size 0 and no copies. Duplicate rows and rows without
    an id each count as a document, texts are counted in full regardless of length, and empty input returns no rows.
    """
    source = F.col("source").cast("string").alias("source")
    size = F.col("size")
    sample_key = F.xxhash64(F.lit(seed), frames.row_key()).alias("draw")
    doc_sizes = store(
        docs.select(source, word_count(frames.text()).alias("size"), sample_key)
    )
    slices = store(compute_slice_offsets(doc_sizes, "source", size))
    sources = slices.groupBy("source").agg(F.sum("total").alias("source_size"))
    sources = lookup(
        sources,
        weights.select(source, F.col("weight").cast("double")),
        ["source"],
        nulls_match=True,
    )
    targets = allocate_capped_targets(
        store(sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))),
        size_ratio,
        max_epochs,
    )
    cutoffs = store(_with_sampling_cutoff(targets, doc_sizes, slices))
    cutoffs = (
        F.broadcast(cutoffs)
        if estimated_bytes(cutoffs) <= _BROADCAST_BYTES
        else cutoffs
    )
    joined = lookup(
        wrap_rows(docs, frames.doc_id(), source, sample_key),
        cutoffs,
        ["source"],
        "inner",
        nulls_match=True,
    )
    joined = joined.withColumn("size", word_count(F.col("row.text").cast("string")))

    # Only the document at the sampling cutoff and its duplicates need a running word count.
    is_boundary = F.equal_null("draw", "last_draw")
    duplicate_window = Window.partitionBy("source").orderBy("size")
    boundary_docs = joined.filter(is_boundary).withColumn(
        "wanted", F.col("wanted") - (F.row_number().over(duplicate_window) - 1) * size
    )
    other_docs = joined.filter(~is_boundary).withColumn(
        "wanted", F.when(F.col("draw") < F.col("last_draw"), size).otherwise(0.0)
    )
    plan = other_docs.union(boundary_docs)
    full_epochs = _full_epochs()
    words_needed = F.col("wanted")
    if exact:
        extra_words = F.least(
            size, F.greatest(F.round(words_needed).cast("long"), F.lit(0))
        )
    else:
        extra_words = F.when(words_needed > size / 2, size).otherwise(0)
    plan = plan.withColumn(
        "taken", F.when(size > 0, full_epochs * size + extra_words).otherwise(0)
    )
    copies = F.zeroifnull(F.ceil(F.try_divide("taken", size))).alias("copies")
    return plan.select(
        "row", "doc_id", "source", "size", "source_size", "target", copies, "taken"
    )


def _full_epochs() -> Column:
    return F.floor(F.try_divide("target", "source_size"))


def _with_sampling_cutoff(
    targets: DataFrame, doc_sizes: DataFrame, slices: DataFrame
) -> DataFrame:
    """Add the sample key where each source's fractional epoch ends (``last_draw``) and the words still ``wanted``.

    The slice totals identify the slice that contains the cutoff, so only that slice has to be sorted.
    """
    fractions = targets.select(
        "source",
        (F.col("target") - _full_epochs() * F.col("source_size")).alias("fraction"),
    )
    fraction = F.col("fraction")
    slice_offset = F.col("earlier")
    cutoff_slices = lookup(slices, fractions, ["source"], nulls_match=True)
    cutoff_slices = cutoff_slices.filter(
        (slice_offset <= fraction) & (fraction < slice_offset + F.col("total"))
    )
    candidates = with_running_total(
        doc_sizes, cutoff_slices, "source", F.col("size")
    ).filter(F.col("before") <= fraction)
    cutoff = F.max(
        F.struct(
            F.col("draw").alias("last_draw"),
            (fraction - F.col("before")).alias("wanted"),
        )
    ).alias("end")
    return lookup(
        targets,
        candidates.groupBy("source").agg(cutoff).select("source", "end.*"),
        ["source"],
        nulls_match=True,
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand the output of ``plan_mix`` into one row per copy, with the original document columns.

    A partial copy is truncated after the last word taken, and its ``n_chars`` is updated if that column exists.
    """
    copies = plan.select(
        "*", F.posexplode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    )
    remaining_words = F.col("taken") - F.col("pos") * F.col("size")
    text = first_words(F.col("row.text"), remaining_words)
    truncated_row = F.col("row").withField("text", text)
    row_schema = plan.schema["row"].dataType
    if "n_chars" in row_schema.names:
        truncated_row = truncated_row.withField(
            "n_chars", F.length(text).cast(row_schema["n_chars"].dataType)
        )
    return copies.select(
        F.when(remaining_words < F.col("size"), truncated_row)
        .otherwise(F.col("row"))
        .alias("row")
    ).select("row.*")
