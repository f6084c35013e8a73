"""Derived tables computed per source file, so that an incremental refresh reads only the changed files.

A derived table's label metadata holds a short entry for each source file it was built from. Comparing it with
the current source files identifies the remaining work, regardless of what wrote the source or where a job stopped.
"""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.keyed import union_by_name
from fleetspark.operators.lineage import materialize
from fleetspark.operators.parallel import is_broadcastable
from fleetspark.sources.layouts import Layout, by_hash
from fleetspark.sources.tables import Table

# Column that identifies each row's source file.
FILE = "_file"

_FILE_ID_LENGTH = 16
# Maximum number of changed files to list in a filter. Above this, the table is fully rebuilt.
_MAX_CHANGES = 10_000


class SourceFileTracker:
    """Detects changes to the source tables' files relative to ``known_stamps``, without opening any of them.

    ``stamps`` maps each file ID to the file's size and modification time; pass it as ``known_stamps`` on the next run.
    An overwritten file appears in both ``gone`` and ``new``.
    """

    def __init__(self, sources: Sequence[Table], known_stamps: Mapping[str, str]):
        self._sources = [list(source.read_by_file(FILE)) for source in sources]
        current_stamps = {
            path: stamp
            for scans in self._sources
            for _, stamps in scans
            for path, stamp in stamps.items()
        }
        file_ids = {
            path: hashlib.md5(path.encode(), usedforsecurity=False).hexdigest()[
                :_FILE_ID_LENGTH
            ]
            for path in current_stamps
        }
        self.stamps = {file_ids[path]: stamp for path, stamp in current_stamps.items()}
        self.new = [
            path
            for path, stamp in current_stamps.items()
            if known_stamps.get(file_ids[path]) != stamp
        ]
        self.gone = [
            file_id
            for file_id, stamp in known_stamps.items()
            if self.stamps.get(file_id) != stamp
        ]

    @property
    def few_changed(self) -> bool:
        return len(self.new) + len(self.gone) <= _MAX_CHANGES

    def read(self, only_new: bool) -> list[DataFrame]:
        """Return one DataFrame per source table, with each row's file ID in ``FILE``."""

        def filter_files(df: DataFrame, stamps: Mapping[str, str]) -> DataFrame:
            new_paths = [path for path in self.new if path in stamps]
            return (
                df.filter(F.col(FILE).isin(new_paths) if new_paths else F.lit(False))
                if only_new
                else df
            )

        file_id = F.left(F.md5(FILE), F.lit(_FILE_ID_LENGTH))
        return [
            union_by_name(starmap(filter_files, scans)).withColumn(FILE, file_id)
            for scans in self._sources
        ]


def build_lookup_layout(column: str) -> Layout:
    """Build the layout for a derived table that serves lookups by ``column``.

    Rows are hash-partitioned by source file. A lookup opens every partition, so fewer are used than usual.
    """
    return Layout(
        lambda num_partitions, parts: by_hash(FILE)(1 + num_partitions // 16, parts),
        sort_by=[column],
        searched=[column],
    )


def hash_settings(*settings: object) -> str:
    """Return a hash of the settings that the derived rows depend on."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()


def catch_up(
    table: Table,
    sources: Sequence[Table],
    derive: Callable[..., DataFrame],
    recipe: str = "",
) -> Table:
    """Incrementally refresh ``table`` to equal ``derive`` over all source rows, processing only new files.

    ``derive`` takes one DataFrame per source. It must preserve ``FILE`` and never combine rows from different
    files. Rows from deleted or overwritten files are removed, and a change of ``recipe`` triggers a full rebuild.
    """
    previous_metadata = table.label() or {}
    known_stamps = (
        previous_metadata["files"] if previous_metadata.get("recipe") == recipe else {}
    )
    tracker = SourceFileTracker(sources, known_stamps)
    metadata = {"recipe": recipe, "files": tracker.stamps}
    if metadata == previous_metadata:
        return table

    if len(tracker.gone) == len(known_stamps) or not tracker.few_changed:
        table.replace(derive(*tracker.read(only_new=False)), metadata)
    elif not tracker.gone:
        table.append(derive(*tracker.read(only_new=True)), metadata)
    else:
        new_df = materialize(derive(*tracker.read(only_new=True)))
        is_stale = F.col(FILE).isin(tracker.gone)
        changed_df = union_by_name([table.read().filter(is_stale), new_df])
        table.rewrite_around(
            changed_df,
            lambda existing_df: union_by_name([existing_df.filter(~is_stale), new_df]),
            metadata,
        )
    return table


def get_column_maxima(table: Table, *columns: str) -> dict:
    """Return the maximum of each column. For large tables, per-file maxima are persisted to avoid rescanning."""
    df = table.read()
    max_exprs = [F.max(name).alias(name) for name in columns]
    if not is_broadcastable(df):
        maxima_table = Table(table.spark, f"{table.folder}/_maxima")
        df = catch_up(
            maxima_table,
            [table],
            lambda new_df: new_df.groupBy(FILE).agg(*max_exprs),
            hash_settings(columns),
        ).read()
    return df.agg(*max_exprs).first().asDict()
