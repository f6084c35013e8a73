"""Shared helpers for reading the landing zone and starting streaming queries."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetspark.files import HadoopFiles
from fleetspark.operators.lineage import temporary_steps
from fleetspark.sources.schemas import SCHEMAS
from fleetspark.sources.tables import Table
from fleetspark.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LandingZone:
    """A folder with one subfolder of incoming files per table.

    Without a trigger ``interval`` such as ``"1 minute"``, a stream processes the available files and then stops.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def stream(self, spark: SparkSession, table_name: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[table_name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.folder}/{table_name}")


class ForeignStreamError(RuntimeError):
    """Raised when a table was written under another checkpoint, so its batch IDs are not comparable to this stream's."""


class MicroBatch(NamedTuple):
    """A micro-batch identifier used to label writes: the query ID from the checkpoint and the batch ID."""

    stream: str
    number: int

    def last_in(self, table: Table) -> int:
        """Return the table's last committed batch ID, or -1 if it has none. The batch must belong to this stream."""
        query_id, batch_id = table.label() or (self.stream, -1)
        if query_id != self.stream:
            raise ForeignStreamError(
                f"restore the checkpoint that wrote {table.folder}, or start a new table too"
            )
        return batch_id

    def is_in(self, table: Table) -> bool:
        """Return whether this batch is already committed to the table, as when the stream stopped right after writing it."""
        return self.last_in(table) >= self.number


def start(
    warehouse: Warehouse,
    stream_name: str,
    landing: LandingZone,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, MicroBatch], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch and checkpoints to the warehouse.

    Put joins and windows in ``write_batch``, where they run as batch queries that can split skewed keys.
    """
    checkpoint_dir = f"{warehouse.root}/_streams/{stream_name}"

    @temporary_steps()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = json.loads(
            HadoopFiles(warehouse.spark).read_text(f"{checkpoint_dir}/metadata")
        )
        write_batch(batch_df, MicroBatch(metadata["id"], batch_id))

    trigger_options = (
        {"processingTime": landing.interval}
        if landing.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
        .start()
    )
