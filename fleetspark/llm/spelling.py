"""Group rare spellings under a much more frequent word at edit distance 1.

Words are stored in a permuterm index: a terminator is appended to each word and all its rotations are sorted.
Rotated so that the edited character comes last, ``col?ur`` becomes ``ur$col?``. Words that differ only in that
character are the rotations with the prefix ``ur$col`` plus one character, and the word with that character
deleted is the rotation ``ur$col`` itself. To exclude longer rotations with the same prefix from the range, every
rotation is indexed under two keys: the rotation without its last character, and the full rotation.

A range therefore holds at most one word per character of the alphabet, regardless of data skew, and all its
words are neighbours of each other. A single scan gives each word its neighbour count and the most frequent word
in the range, so word pairs are never materialized.
"""

import math
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm import frames
from fleetspark.llm.arrays import rows_to_batches, batches_to_rows
from fleetspark.llm.exchange import compute_num_shards
from fleetspark.llm.frames import store, stores_result
from fleetspark.operators.keyed import lookup

LATIN_WORD_PATTERN = r"[A-Za-z\xC0-\xFF]+"

# This byte never occurs in UTF-8, so words may contain any character.
_TERMINATOR = b"\xff"
# Index entry kinds. A rotation either equals its prefix (_WHOLE) or has one more character (_EDITED). If that
# character repeats the previous one (_DOUBLED), deleting either gives the same word, so only the first range counts it.
_WHOLE, _EDITED, _DOUBLED = range(3)
# The total size of a word's rotations is quadratic in its length, so longer prefixes are hashed.
_MAX_LITERAL_PREFIX_LENGTH = 64
_ROTATIONS_PER_TASK = 1_000_000
_ROTATION_SCHEMA = pa.schema(
    {"prefix": pa.binary(), "kind": pa.int32(), "rank": pa.int64()}
)


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match in the full ``text``, lowercasing A-Z. Null text yields no rows."""
    matches = F.explode(F.regexp_extract_all(frames.text(), F.lit(pattern), 0)).alias(
        "word"
    )
    is_ascii = F.octet_length("word") == F.length("word")
    lowercased = F.when(is_ascii, F.lower("word")).otherwise(
        F.translate("word", ascii_uppercase, ascii_lowercase)
    )
    return docs.select(frames.doc_id(), matches).withColumn("word", lowercased)


def count_spellings(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each distinct ``word`` and its count ``n``, including duplicate rows in the count.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are returned.
    """
    words = occurrences.select(F.col("word").cast("string")).filter(
        F.length("word") >= min_length
    )
    return (
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


@stores_result
def group_variants(spellings: DataFrame, ratio: float = 10) -> DataFrame:
    """Map each distinct ``word``, with occurrence count ``n``, to its likely correct spelling.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. Returns ``word``,
    ``n``, the neighbour count ``n_near``, and the word's ``form`` with its count ``form_n``. The form is the most
    frequent neighbour (ties go to the first in code point order) if it is at least ``ratio`` times as frequent,
    and null otherwise. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Rows with a null word or without a positive count are dropped, other columns are ignored, and empty input
    returns no rows. Time per word is linear in its length. Beyond 64 code points, substrings are compared by
    128-bit hashes.
    """
    if ratio <= 1:
        raise ValueError("a form must be commoner than its variants")
    words = (
        spellings.select(F.col("word").cast("string"), F.col("n").cast("long"))
        .dropna()
        .filter("n > 0")
    )
    # A lower rank means a preferred form. The rank also serves as the word's ID from here on.
    ranked = store(
        store(words)
        .orderBy(F.desc("n"), "word")
        .withColumn("rank", F.monotonically_increasing_id())
    )
    stat_exprs = (
        F.sum(2 * F.length("word") + 1),
        F.max(F.length("word")),
        F.max("n") / F.min("n"),
    )
    num_rotations, max_word_length, max_count_ratio = ranked.agg(
        *map(F.zeroifnull, stat_exprs)
    ).first()

    # Repartition explicitly: Spark would size tasks by the stored words, which are far smaller than their rotations.
    num_partitions = compute_num_shards(
        ranked.sparkSession, num_rotations, _ROTATIONS_PER_TASK
    )
    partitioned = ranked.select("word", "rank").repartition(num_partitions, "rank")
    index = _build_literal_rotations(partitioned)
    if max_word_length > _MAX_LITERAL_PREFIX_LENGTH:
        index = index.unionByName(_build_hashed_rotations(partitioned))
    neighbour_stats = _scan_ranges(index, num_partitions)
    forms = ranked.select(
        F.col("rank").alias("best"),
        F.col("word").alias("form"),
        F.col("n").alias("form_n"),
    )
    candidates = ranked.join(
        lookup(store(neighbour_stats), forms, ["best"]), "rank", "left"
    )
    form_columns = {
        name: F.when(F.col("form_n") >= F.col("n") * ratio, F.col(name))
        for name in ("form", "form_n")
    }
    linked = store(
        candidates.withColumns(form_columns | {"n_near": F.zeroifnull("n_near")})
    )

    roots = _resolve_roots(
        linked, longest_chain=1 + math.log(max(max_count_ratio, 1), ratio)
    )
    root = F.coalesce("root", "word").alias("root")
    return lookup(linked, roots, ["word"]).select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def _build_literal_rotations(ranked: DataFrame) -> DataFrame:
    """Build the index entries whose ``prefix`` is short enough to store unhashed."""
    word = F.col("word")
    length = F.length("word")
    position = F.col("place")
    skipped = F.col("skipped")
    entry = F.explode(F.sequence(F.lit(0), 2 * length)).alias("entry")
    entries = ranked.filter(length <= _MAX_LITERAL_PREFIX_LENGTH + 1).select(
        "word", "rank", entry
    )
    entries = entries.withColumns(
        {"place": F.shiftright("entry", 1), "skipped": F.col("entry") % 2}
    )

    def char_at(char_position: Column) -> Column:
        return F.substring(word, char_position, 1)

    after = F.substring(word, position + skipped + 1, length)
    before = F.substring(word, 1, position)
    prefix = F.concat(after.cast("binary"), F.lit(_TERMINATOR), before.cast("binary"))
    is_doubled = (position > 0) & (char_at(position) == char_at(position + 1))
    kind = F.when(skipped == 0, _WHOLE).when(is_doubled, _DOUBLED).otherwise(_EDITED)
    return entries.filter(length - skipped <= _MAX_LITERAL_PREFIX_LENGTH).select(
        prefix.alias("prefix"), kind.alias("kind"), "rank"
    )


def _build_hashed_rotations(ranked: DataFrame) -> DataFrame:
    """Build the index entries whose ``prefix`` is too long to store unhashed.

    Each key is a marker that cannot occur in a literal prefix, followed by the digests of the text on both
    sides of the rotation point.
    """

    def compute_running_digests(characters: Iterable[str]) -> list[bytes]:
        hasher = xxhash.xxh3_128()
        return [
            hasher.digest(),
            *(
                hasher.update(character.encode()) or hasher.digest()
                for character in characters
            ),
        ]

    def iter_entries(word: str, rank: int) -> Iterator[tuple]:
        before = compute_running_digests(word)
        after = compute_running_digests(reversed(word))[::-1]
        for position in range(len(word) + 1):
            yield 2 * _TERMINATOR + after[position] + before[position], _WHOLE, rank
            if position < len(word) and len(word) - 1 > _MAX_LITERAL_PREFIX_LENGTH:
                kind = (
                    _DOUBLED
                    if position and word[position] == word[position - 1]
                    else _EDITED
                )
                yield 2 * _TERMINATOR + after[position + 1] + before[
                    position
                ], kind, rank

    def generate_rotations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                entry
                for row in batches_to_rows(batches)
                for entry in iter_entries(**row)
            ),
            _ROTATION_SCHEMA,
        )

    long_words = ranked.filter(F.length("word") > _MAX_LITERAL_PREFIX_LENGTH).select(
        "word", "rank"
    )
    return long_words.mapInArrow(
        generate_rotations, "prefix binary, kind int, rank long"
    )


def _scan_ranges(index: DataFrame, num_partitions: int) -> DataFrame:
    """Return ``rank``, ``n_near`` and ``best`` for each word that has neighbours.

    ``best`` is the lowest rank among the word and its neighbours. Two words that differ by a substitution share
    exactly one range, as do words that differ by a deletion once doubled characters are excluded. A word's
    per-range counts can therefore be summed without double counting.
    """
    kind = F.col("kind")
    prefix_window = Window.partitionBy("prefix")
    range_stats = index.repartitionByRange(num_partitions, "prefix").withColumns(
        {
            "others": F.count("*").over(prefix_window) - 1,
            "whole": F.count_if(kind == _WHOLE).over(prefix_window),
            "doubled": F.count_if(kind == _DOUBLED).over(prefix_window),
            "best": F.min("rank").over(prefix_window),
        }
    )
    double_counted = (
        F.when(kind == _WHOLE, F.col("doubled"))
        .when(kind == _DOUBLED, F.col("whole"))
        .otherwise(0)
    )
    neighbour_count = F.sum(F.col("others") - double_counted).alias("n_near")
    return (
        range_stats.filter("others > 0")
        .groupBy("rank")
        .agg(neighbour_count, F.min("best").alias("best"))
    )


def _resolve_roots(linked: DataFrame, longest_chain: float) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form, using pointer jumping.

    Each link multiplies the count by at least the ratio, so the maximum count divided by the minimum count
    bounds the chain length.
    """
    pointers = linked.filter(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    for _ in range(math.ceil(math.log2(longest_chain))):
        joined = lookup(pointers, pointers.toDF("root", "further"), ["root"])
        pointers = store(
            joined.select("word", F.coalesce("further", "root").alias("root"))
        )
    return pointers
