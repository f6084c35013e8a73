"""Substring matching against a dictionary stored in a table of any size.

Each word is indexed by its prefix, truncated to one of a few fixed lengths. Each string emits its substrings of
those lengths as join keys, so one join retrieves every word it could contain, regardless of word length. Long
strings are looked up and matched one window at a time.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetspark.llm.arrays import rows_to_batches, batches_to_rows
from fleetspark.llm.frames import store
from fleetspark.operators.keyed import lookup

_PREFIX_LENGTHS = (1, 2, 3, 4, 5, 6, 8, 11, 16)
_WINDOW_SIZE = 2048
_LOOKUP_SCHEMA = pa.schema(
    {"key": pa.int64(), "start": pa.int32(), "opening": pa.string()}
)


class Lexicon:
    """An in-memory prefix index of words, each with an integer value."""

    def __init__(self, entries: Iterable[tuple[str, int]]):
        self._filed: dict[str, list[tuple[str, int]]] = {}
        for word, value in entries:
            length = max(
                (length for length in _PREFIX_LENGTHS if length <= len(word)), default=0
            )
            self._filed.setdefault(word[:length], []).append((word, value))
        self._lengths = sorted(set(map(len, self._filed)) - {0})

    def occurrences(
        self, text: str, offset: int = 0, window_size: int | None = None
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, value) for each match starting in the window at ``offset``, ordered by start."""
        for start in range(len(text))[offset:][:window_size]:
            for length in self._lengths:
                if start + length <= len(text):
                    for word, value in self._filed.get(
                        text[start : start + length], ()
                    ):
                        if text.startswith(word, start):
                            yield start, start + len(word), value


def map_with_dictionary(
    dictionary: DataFrame,
    strings: DataFrame,
    map_fn: Callable[[str, np.ndarray], object],
    result_type: pa.DataType,
    normalize: Callable[[str], str] = str,
) -> DataFrame:
    """Apply ``map_fn`` to each distinct string and its matches, returning ``key`` (its 64-bit hash) and ``result``.

    ``dictionary`` has a word column and an integer value column, and ``strings`` has one column. ``map_fn`` receives
    the matches as (start, end, value) rows, ordered by start. Matching runs on the output of ``normalize``, which
    must preserve the string's length.
    """
    strings = store(
        strings.toDF("string")
        .dropna()
        .distinct()
        .withColumn("key", F.xxhash64("string"))
    )
    result_schema = pa.schema({"key": pa.int64(), "result": result_type})

    def emit_prefix_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in batches_to_rows(batches):
            text = normalize(row["string"])
            for offset in range(0, len(text), _WINDOW_SIZE):
                starts = range(offset, min(offset + _WINDOW_SIZE, len(text)))
                prefixes = {
                    text[start : start + length]
                    for start in starts
                    for length in _PREFIX_LENGTHS
                }
                yield from ((row["key"], offset, prefix) for prefix in prefixes)

    def match_and_map(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in groupby(batches_to_rows(batches), itemgetter("key")):
            string, matches = next(rows)["string"], array("q")
            text = normalize(string)
            for window in rows:
                lexicon = Lexicon(
                    (entry["word"], entry["number"]) for entry in window["words"]
                )
                for occurrence in lexicon.occurrences(
                    text, window["start"], _WINDOW_SIZE
                ):
                    matches.extend(occurrence)
            yield key, map_fn(string, np.frombuffer(matches, np.int64).reshape(-1, 3))

    prefix_length = F.greatest(
        *(F.when(F.length("word") >= length, length) for length in _PREFIX_LENGTHS)
    )
    prefix_index = dictionary.toDF("word", "number").withColumn(
        "opening", F.left("word", prefix_length)
    )
    queries = strings.mapInArrow(
        lambda batches: rows_to_batches(emit_prefix_queries(batches), _LOOKUP_SCHEMA),
        from_arrow_schema(_LOOKUP_SCHEMA),
    )
    # Use a sort-merge join: words compress so well that Spark would broadcast a dictionary ten times its stored size.
    candidates = lookup(
        queries, prefix_index.hint("merge"), ["opening"], "inner"
    ).groupBy("key", "start")
    candidates = candidates.agg(
        F.collect_list(F.struct("word", "number")).alias("words")
    )
    sorted_df = (
        strings.unionByName(candidates, True)
        .repartition("key")
        .sortWithinPartitions("key", "start")
    )
    return store(
        sorted_df.mapInArrow(
            lambda batches: rows_to_batches(match_and_map(batches), result_schema),
            from_arrow_schema(result_schema),
        )
    )
