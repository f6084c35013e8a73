"""Edit-distance similarity joins that find every match without a cross join.

If a string is split into ``k + 1`` segments, ``k`` edits must leave at least one intact. Candidate pairs
therefore come from an equi-join of one side's segments with the other side's substrings, and only those
are verified. See Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011).

The joins take one DataFrame of distinct ``text`` values and one of distinct ``entry`` values, and preserve
the other columns of both. The output may contain duplicate pairs. The entries form a dictionary whose longest
entry bounds the work, so the cost of each text is linear in its length.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.numbers import int_div
from fleetspark.functions.text import ColumnOrName, as_column, find_all

# Maximum length of the segment prefix (seed) used as the join key.
_SEED_LENGTH = 6
# Broadcast the dictionary's seeds up to this estimated size in characters. Text seeds are never broadcast.
_MAX_BROADCAST_CHARACTERS = 20_000_000
# Stride between a text's sliding windows, as a multiple of the longest entry's length.
_WINDOW_STRIDE = 3


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert the threshold's decimal representation to a fraction, avoiding floating-point error."""
    return Fraction(str(threshold))


def similar_texts(
    texts: DataFrame, entries: DataFrame, at_least: Fraction
) -> DataFrame:
    """Return pairs whose normalised Levenshtein similarity, ``agreeing / length``, is at least ``at_least``.

    ``length`` is the length of the longer string, and ``agreeing`` is that length minus the edit distance.
    """
    stats = _compute_dictionary_stats(entries)
    eligible_texts = texts.filter(
        F.length("text") <= math.floor(stats.longest / at_least)
    )
    seeds = _split_into_segments(entries, "entry", (1 - at_least) / at_least).hint(
        stats.join
    )
    candidates = _find_seed_matches(
        seeds, _explode_seeds(eligible_texts, "text"), "text"
    )
    end_offset = F.length("text") - F.col("needle_length") - F.col("offset")
    length = F.greatest("needle_length", F.length("text"))
    matching_length = _matching_length(
        "text", "entry", length, F.abs("offset") + F.abs(end_offset) <= F.col("edits")
    )
    return _filter_by_similarity(
        candidates.select(
            *texts.columns, *entries.columns, matching_length, length.alias("length")
        ),
        at_least,
    )


def similar_parts(
    texts: DataFrame, entries: DataFrame, at_least: Fraction, length_ratio: float = 1.0
) -> DataFrame:
    """Like ``similar_texts``, but compare the shorter string with equal-length substrings of the longer one.

    The longer string must be at least ``length_ratio`` times as long.
    """
    stats = _compute_dictionary_stats(entries)

    def score_substrings(
        candidates: DataFrame,
        needle: str,
        haystack: str,
        full_length: Column,
        *columns: str,
    ) -> DataFrame:
        length = F.col("needle_length")
        # Between equal-length strings every insertion also needs a deletion, which halves the maximum shift.
        max_shift = int_div(F.col("edits"), 2)
        min_start = F.greatest(F.col("offset") - max_shift, F.lit(0))
        max_start = F.least(F.col("offset") + max_shift, F.length(haystack) - length)
        valid_candidates = candidates.filter(
            F.col("is_whole")
            & (full_length >= length * length_ratio)
            & (min_start <= max_start)
        )
        substring = F.substr(haystack, F.col("start").cast("int") + 1, length)
        return valid_candidates.withColumn(
            "start", F.explode(F.sequence(min_start, max_start))
        ).select(
            *columns,
            *entries.columns,
            _matching_length(needle, substring, length),
            length.alias("length"),
        )

    text_segments = _split_into_segments(
        texts.filter(F.length("text") * length_ratio <= stats.longest),
        "text",
        1 - at_least,
    )
    candidates = _find_seed_matches(
        text_segments, _explode_seeds(entries, "entry").hint(stats.join), "entry"
    )
    texts_in_entries = score_substrings(
        candidates, "text", "entry", F.length("entry"), *texts.columns
    )

    # Search texts in sliding windows that overlap by the longest entry, carrying a hash instead of the full text.
    hashed_texts = texts.withColumn("_digest", F.md5("text"))
    stride = _WINDOW_STRIDE * stats.longest
    windows = F.explode(
        find_all("text", f"(?s)(?=(.{{1,{stride + stats.longest}}})).{{1,{stride}}}", 1)
    )
    windows = hashed_texts.select(
        "_digest", F.length("text").alias("_whole"), windows.alias("window")
    )
    seeds = _split_into_segments(entries, "entry", 1 - at_least).hint(stats.join)
    candidates = _find_seed_matches(seeds, _explode_seeds(windows, "window"), "window")
    entries_in_texts = _filter_by_similarity(
        score_substrings(candidates, "entry", "window", F.col("_whole"), "_digest"),
        at_least,
    ).distinct()
    return _filter_by_similarity(texts_in_entries, at_least).unionByName(
        entries_in_texts.join(hashed_texts.hint("merge"), "_digest").drop("_digest")
    )


def with_deletion_variants(df: DataFrame, column: str, max_deletions: int) -> DataFrame:
    """Return one row per ``variant`` of a short code with up to ``max_deletions`` characters deleted.

    The longest variant that two codes share is their longest common subsequence.
    """

    def single_deletions(code: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(code) + 1)
        return F.transform(
            positions, lambda position: F.overlay(code, F.lit(""), position, 1)
        )

    variants = F.array(column)
    for _ in range(max_deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, single_deletions)))
    return df.withColumn("variant", F.explode(variants))


class _DictionaryStats(NamedTuple):
    longest: int
    join: str


def _compute_dictionary_stats(entries: DataFrame) -> _DictionaryStats:
    length = F.length("entry").cast("long")
    max_length, estimated_chars = entries.agg(
        F.max(length), F.sum(length * length * _SEED_LENGTH)
    ).first()
    return _DictionaryStats(
        max_length or 1,
        "broadcast" if (estimated_chars or 0) <= _MAX_BROADCAST_CHARACTERS else "merge",
    )


def _split_into_segments(
    needles: DataFrame, needle: str, edits_per_character: Fraction
) -> DataFrame:
    """Split each needle into ``edits + 1`` segments, where ``edits`` is its maximum allowed edit distance."""
    length = F.col("needle_length").cast("long")
    max_edits = int_div(
        length * edits_per_character.numerator, edits_per_character.denominator
    )
    start, end = (
        int_div((F.col("number") + step) * length, F.col("edits") + 1).cast("int")
        for step in (0, 1)
    )
    return (
        needles.withColumn("needle_length", F.length(needle))
        .withColumn("edits", max_edits)
        .withColumn("number", F.explode(F.sequence(F.lit(0), "edits")))
        .withColumns(
            {
                "segment_start": start,
                "segment": F.substr(needle, start + 1, end - start),
            }
        )
        .withColumn("seed", F.substring("segment", 1, _SEED_LENGTH))
    )


def _explode_seeds(haystacks: DataFrame, haystack: str) -> DataFrame:
    """Return one row per ``seed`` (n-gram up to the seed length) of each haystack, with its position in ``place``."""
    ngrams = find_all(haystack, f"(?s)(?=(.{{1,{_SEED_LENGTH}}})).", 1)
    return (
        haystacks.select("*", F.posexplode(ngrams).alias("place", "ahead"))
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.length("ahead"))))
        .withColumn("seed", F.left("ahead", "size"))
    )


def _find_seed_matches(
    segments: DataFrame, substrings: DataFrame, haystack: str
) -> DataFrame:
    """Join on ``seed``, adding whether the full segment matches (``is_whole``) and the needle's ``offset``."""
    is_full_match = F.substr(
        haystack, F.col("place") + 1, F.length("segment")
    ) == F.col("segment")
    offset = F.col("place") - F.col("segment_start")
    return substrings.join(segments, "seed").withColumns(
        {"is_whole": is_full_match, "offset": offset}
    )


def _matching_length(
    left: ColumnOrName,
    right: ColumnOrName,
    length: Column,
    prefilter: Column | bool = True,
) -> Column:
    """Return ``length`` minus the edit distance, or a negative value if the distance exceeds ``edits``.

    Spark may reorder filters, so the cheap checks guard the distance computation inside the expression.
    """
    distance = F.call_function(
        "levenshtein", as_column(left), as_column(right), F.col("edits").cast("int")
    )
    # levenshtein returns -1 above its threshold; pmod maps that to length + 1.
    bounded_distance = F.pmod(distance, length + 2)
    return F.when(F.col("is_whole") & prefilter, length - bounded_distance).alias(
        "agreeing"
    )


def _filter_by_similarity(pairs: DataFrame, at_least: Fraction) -> DataFrame:
    matching_length = F.col("agreeing").cast("long")
    length = F.col("length").cast("long")
    return pairs.filter(
        matching_length * at_least.denominator >= length * at_least.numerator
    )
