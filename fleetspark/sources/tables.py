"""Atomic writes to plain Parquet or CSV folders.

Spark's overwrite mode deletes a table before writing it, and its append mode exposes a partial batch if the
job fails while committing. To avoid this, every write goes to new folders and then publishes a small manifest
listing the folders of each partition. A job can read the table it replaces, and a failed run leaves the table
unchanged. Concurrent writers to the same table are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetspark.files import HadoopFiles
from fleetspark.operators.keyed import conform, lookup, union_by_name
from fleetspark.operators.lineage import materialize_once
from fleetspark.operators.parallel import estimated_bytes
from fleetspark.sources.layouts import (
    PARTITION_COLUMN,
    Layout,
    Partitioner,
    estimate_partition_count,
    get_bloom_filter_options,
)

_WRITE_COLUMN = "_write"
_EMPTY_PARTITION_STATE = {"partitions": {}, "bytes": 0}


class Table:
    """A manifest-backed table in ``folder``. It includes the read-only ``initial`` rows until first replaced.

    ``layout`` is a ``Layout`` or just its ``partition_by`` value. It takes effect when the table is created or
    replaced, and is stored in the manifest. With size-based partitioning, a write that doubles the target partition
    count also repartitions the table, so repartitioning rewrites less than twice the table size in total.

    Writes return the written rows, read back from storage. Their ``label`` is any JSON value to commit atomically
    with the data, such as the writer's progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial: Callable[[], DataFrame] | None = None,
        layout: Layout | Partitioner | str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark, self.folder = spark, folder
        self._initial = initial
        self._layout = layout if isinstance(layout, Layout) else Layout(layout)
        self._format = file_format
        self._options = dict(options or {})
        self._files = HadoopFiles(spark)

    def exists(self) -> bool:
        return self._initial is not None or self._files.exists(self._manifest_path(1))

    def label(self):
        """Return the label of the latest write."""
        return self._manifest()["label"]

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``partition_filter``, e.g. from ``month_partition_filter``, prunes partitions only if the stored
        partitioning matches this instance's layout.
        """
        manifest = self._manifest()
        return self._read(
            manifest,
            (
                partition_filter
                if manifest["partition_by"] == self._layout.partition_by
                else None
            ),
        )

    def read_if_exists(
        self, partition_filter: Column | None = None
    ) -> DataFrame | None:
        return self.read(partition_filter) if self.exists() else None

    def read_around(self, rows: DataFrame) -> DataFrame | None:
        """Read at least the partitions that ``rows`` map to, or return None if the table does not exist."""
        if not self.exists():
            return None
        manifest = self._manifest()
        if len(manifest["partitions"]) > 1:
            manifest = self._restricted(
                manifest, self._partitions_of(rows, manifest["partition_by"])
            )
        return self._read(manifest)

    def read_by_file(
        self, path_column: str
    ) -> Iterator[tuple[DataFrame, dict[str, str]]]:
        """Yield the initial and written rows, each with file paths in ``path_column`` and a path-to-fingerprint map.

        A fingerprint changes when its file does. Files written by the table itself are immutable.
        """
        for df in self._parts(self._manifest()):
            # Spark formats URIs without a host in two ways, so normalize them.
            paths = [path.replace(":///", ":/", 1) for path in df.inputFiles()]
            fingerprints = dict.fromkeys(paths, "") | self._files.stamps(
                path for path in paths if f"/{_WRITE_COLUMN}=" not in path
            )
            yield df.withColumn(
                path_column, F.col("_metadata.file_path") if paths else F.lit("")
            ), fingerprints

    def replace(
        self,
        rows: DataFrame,
        label=None,
        remarks: Sequence[str] = (),
        in_order: bool = False,
    ) -> DataFrame:
        """Overwrite the table. ``remarks`` columns are returned to the caller but excluded from the table schema.

        Set ``in_order`` to preserve the order of rows already sorted by partition; otherwise they are shuffled by partition.
        """
        empty_manifest = (
            self._manifest()
            | _EMPTY_PARTITION_STATE
            | {"schema": None, "keeps_initial": False}
        )
        if self._layout != Layout():
            empty_manifest |= self._fresh_layout()
        return self._add(*self._fitted(empty_manifest, rows), label, in_order, remarks)

    def append(self, rows: DataFrame, label=None, in_order: bool = False) -> DataFrame:
        """Append rows, cast to the previously written types. Schemas are merged, and missing columns read as null."""
        old_manifest = self._manifest()
        new_manifest, rows = self._fitted(old_manifest, rows)
        if (
            old_manifest["partitions"]
            and new_manifest["partition_by"] != old_manifest["partition_by"]
        ):
            new_manifest, _ = self._extended(
                new_manifest | _EMPTY_PARTITION_STATE,
                self._read(old_manifest | {"keeps_initial": False}),
            )
        return self._add(new_manifest, rows, label, in_order)

    def rewrite_around(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label=None,
        remarks: Sequence[str] = (),
    ) -> tuple[DataFrame, DataFrame]:
        """Rewrite the partitions that ``rows`` map to using ``transform``; return the rewritten and untouched rows.

        Initial rows are unpartitioned, so the first rewrite includes all of them.
        """
        old_manifest = self._manifest()
        new_manifest, rows = self._fitted(old_manifest, rows)
        affected_partitions = old_manifest["partitions"].keys()
        if (
            affected_partitions
            and new_manifest["partition_by"] == old_manifest["partition_by"]
        ):
            affected_partitions = self._partitions_of(
                rows, old_manifest["partition_by"]
            )
        affected_df = self._read(self._restricted(old_manifest, affected_partitions))
        retained_manifest = self._restricted(
            new_manifest, old_manifest["partitions"].keys() - affected_partitions
        )
        retained_manifest |= {
            "keeps_initial": False,
            "bytes": max(old_manifest["bytes"] - estimated_bytes(affected_df), 0),
        }
        written_df = self._add(
            retained_manifest, transform(affected_df), label, remarks=remarks
        )
        return written_df, (
            self._read(retained_manifest)
            if retained_manifest["partitions"]
            else written_df.drop(*remarks).limit(0)
        )

    def upsert(self, rows: DataFrame, keys: Sequence[str], label=None) -> DataFrame:
        """Insert rows, replacing all existing rows with the same keys. A key must not move between partitions."""
        if not self.exists():
            return self.replace(rows, label)
        rows = materialize_once(rows)

        def merge_rows(existing_df: DataFrame) -> DataFrame:
            return union_by_name(
                [
                    lookup(
                        existing_df,
                        rows.select(*keys),
                        keys,
                        "left_anti",
                        nulls_match=True,
                    ),
                    rows,
                ]
            )

        self.rewrite_around(rows, merge_rows, label)
        return rows

    def folders_in_use(self) -> list[str]:
        """Return the data folders in the current manifest. Other data folders can be deleted once no job reads them."""
        return [
            f"{self.folder}/{folder}"
            for folders in self._manifest()["partitions"].values()
            for folder in folders
        ]

    def _fresh_layout(self) -> dict:
        """Return the layout fields for a new manifest. Size-based partitioning is not yet ``planned``."""
        static_expr = (
            None if callable(self._layout.partition_by) else self._layout.partition_by
        )
        return vars(self._layout) | {"partition_by": static_expr, "planned": 0}

    def _fitted(self, manifest: dict, rows: DataFrame) -> tuple[dict, DataFrame]:
        """Return the manifest with partitioning sized to include ``rows``, and the rows, materialized if measured."""

        def needs_repartition(planned_count: int) -> bool:
            return (
                estimate_partition_count(
                    self.spark, manifest["bytes"] + estimated_bytes(rows)
                )
                >= 2 * planned_count
            )

        if not callable(self._layout.partition_by):
            return manifest, rows
        if needs_repartition(manifest["planned"] or 1):
            rows = materialize_once(rows)
        if not needs_repartition(manifest["planned"]):
            return manifest, rows
        dfs = [*self._parts(manifest, required=False), rows]
        num_partitions = estimate_partition_count(
            self.spark, sum(map(estimated_bytes, dfs))
        )
        return (
            manifest
            | {
                "partition_by": self._layout.partition_by(num_partitions, dfs),
                "planned": None,
            },
            rows,
        )

    @staticmethod
    def _partitions_of(rows: DataFrame, partition_by: str | None) -> set[str]:
        if partition_by is None:
            return {""}
        return {
            f"{PARTITION_COLUMN}={value}"
            for (value,) in rows.selectExpr(partition_by).distinct().collect()
        }

    @staticmethod
    def _restricted(manifest: dict, partition_names: Collection[str]) -> dict:
        return manifest | {
            "partitions": {
                name: folders
                for name, folders in manifest["partitions"].items()
                if name in partition_names
            }
        }

    def _read(
        self, manifest: dict, partition_filter: Column | None = None
    ) -> DataFrame:
        return union_by_name(self._parts(manifest, partition_filter))

    def _parts(
        self,
        manifest: dict,
        partition_filter: Column | None = None,
        required: bool = True,
    ) -> list[DataFrame]:
        dfs = [self._initial()] if manifest["keeps_initial"] and self._initial else []
        if manifest["schema"]:
            folders = [
                folder
                for partition_folders in manifest["partitions"].values()
                for folder in partition_folders
            ]
            schema = StructType.fromJson(manifest["schema"])
            dfs.append(
                self._scan(
                    folders,
                    schema,
                    partition_filter if manifest["partition_by"] else None,
                )
            )
        if required and not dfs:
            raise FileNotFoundError(f"no table at {self.folder}")
        return dfs

    def _scan(
        self,
        folders: Sequence[str],
        schema: StructType,
        partition_filter: Column | None = None,
    ) -> DataFrame:
        if not folders:
            return conform(self.spark.range(0).drop("id"), schema)
        reader = (
            self.spark.read.format(self._format).options(**self._options).schema(schema)
        )
        paths = [f"{self.folder}/{folder}" for folder in folders]
        if partition_filter is None:
            return reader.load(paths)
        return (
            reader.option("basePath", self.folder)
            .load(paths)
            .filter(partition_filter)
            .drop(_WRITE_COLUMN, PARTITION_COLUMN)
        )

    def _add(
        self,
        manifest: dict,
        rows: DataFrame,
        label,
        in_order: bool = False,
        remarks: Sequence[str] = (),
    ) -> DataFrame:
        """Write the rows to new folders and commit them along with the folders already in ``manifest``."""
        new_manifest, written_df = self._extended(manifest, rows, in_order, remarks)
        if new_manifest["planned"] is None:
            # Measure growth from the written size, or the new partitions' footer overhead could trigger another repartition.
            new_manifest["planned"] = estimate_partition_count(
                self.spark, new_manifest["bytes"]
            )
        self._publish(new_manifest | {"label": label})
        return written_df

    def _extended(
        self,
        manifest: dict,
        rows: DataFrame,
        in_order: bool = False,
        remarks: Sequence[str] = (),
    ) -> tuple[dict, DataFrame]:
        existing_fields = (
            list(StructType.fromJson(manifest["schema"])) if manifest["schema"] else []
        )
        merged_fields = {
            field.name: field
            for field in [*existing_fields, *rows.schema.toNullable(), *existing_fields]
        }
        rows = (
            conform(rows, StructType([merged_fields[name] for name in rows.columns]))
            if existing_fields
            else rows
        )
        new_folders = self._write(rows, manifest, in_order)
        partitions = dict(manifest["partitions"])
        for name, folder in new_folders.items():
            partitions[name] = [*partitions.get(name, ()), folder]
        schema = StructType(
            [field for name, field in merged_fields.items() if name not in remarks]
        )
        written_df = self._scan(list(new_folders.values()), rows.schema)
        total_bytes = manifest["bytes"] + estimated_bytes(written_df)
        return (
            manifest
            | {
                "partitions": partitions,
                "schema": schema.jsonValue(),
                "bytes": total_bytes,
            },
            written_df,
        )

    def _write(self, rows: DataFrame, manifest: dict, in_order: bool) -> dict[str, str]:
        """Write the rows and return the new folder for each non-empty partition."""
        write_dir = f"{_WRITE_COLUMN}=w{uuid.uuid4().hex}"
        options = self._options | get_bloom_filter_options(manifest["searched"])
        sort_by = [column for column in manifest["sort_by"] if column in rows.columns]
        if manifest["partition_by"] is None:
            rows = (
                rows.sortWithinPartitions(*sort_by)
                if sort_by and not in_order
                else rows
            )
            rows.write.save(f"{self.folder}/{write_dir}", self._format, **options)
            return {"": write_dir}
        rows = rows.withColumn(PARTITION_COLUMN, F.expr(manifest["partition_by"]))
        if in_order:
            numbered_df = rows.withColumn("_place", F.monotonically_increasing_id())
            rows = numbered_df.sortWithinPartitions(PARTITION_COLUMN, "_place").drop(
                "_place"
            )
        else:
            rows = rows.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
                PARTITION_COLUMN, *sort_by
            )
        rows.write.save(
            f"{self.folder}/{write_dir}",
            self._format,
            partitionBy=PARTITION_COLUMN,
            **options,
        )
        entries = sorted(self._files.names_in(f"{self.folder}/{write_dir}"))
        return {
            partition: f"{write_dir}/{partition}"
            for partition in entries
            if partition.startswith(f"{PARTITION_COLUMN}=")
        }

    def _manifest(self) -> dict:
        """Load the latest manifest using exponential search, since streaming writes create too many to list."""
        version, step = 0, 1
        while step:
            if self._files.exists(self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        defaults = {"version": 0, "keeps_initial": True, "schema": None, "label": None}
        stored_manifest = (
            json.loads(self._files.read_text(self._manifest_path(version)))
            if version
            else {}
        )
        return (
            defaults | _EMPTY_PARTITION_STATE | self._fresh_layout() | stored_manifest
        )

    def _publish(self, manifest: dict) -> None:
        version = manifest["version"] + 1
        self._files.publish_text(
            self._manifest_path(version), json.dumps(manifest | {"version": version})
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/_manifests/{version:010d}.json"
