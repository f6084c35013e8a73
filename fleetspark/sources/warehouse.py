"""Access by name to the tables used by jobs and queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetspark.files import HadoopFiles
from fleetspark.operators.keyed import conform
from fleetspark.session import create_scratch_dir
from fleetspark.sources.layouts import Layout, Partitioner
from fleetspark.sources.schemas import SCHEMAS
from fleetspark.sources.tables import Table


class EmptyTableError(RuntimeError):
    """Raised when a required table is empty, which would cause a job to publish incorrect results."""


class Warehouse:
    """Input tables at ``<inputs>/<name>.parquet``, overlaid with job output under ``root``.

    Inputs are read-only. Appends and overwrites go under ``root``, and later reads of the same name
    return the updated table, so creating a working copy does not copy any data.
    """

    def __init__(self, spark: SparkSession, inputs: str, root: str | None = None):
        self.spark = spark
        self.inputs = str(inputs).rstrip("/")
        self.root = str(root or inputs).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, inputs: str) -> "Warehouse":
        """Create a temporary working copy of the inputs that lasts until the application ends."""
        return cls(spark, inputs, create_scratch_dir(spark, "warehouse"))

    def table(
        self, name: str, layout: Layout | Partitioner | str | None = None
    ) -> Table:
        input_path = f"{self.inputs}/{name}.parquet"
        read_initial = None
        if name in SCHEMAS and HadoopFiles(self.spark).exists(input_path):
            read_initial = partial(
                self.spark.read.schema(SCHEMAS[name]).parquet, input_path
            )
        return Table(self.spark, f"{self.root}/{name}", read_initial, layout)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_declared(self, name: str) -> DataFrame:
        """Read a table conformed to its declared schema, regardless of the schema it was written with."""
        df = self.read(name)
        return df if df.schema == SCHEMAS[name] else conform(df, SCHEMAS[name])

    def require(self, name: str) -> DataFrame:
        """Read a table, raising ``EmptyTableError`` if it is empty."""
        df = self.read(name)
        if df.isEmpty():
            raise EmptyTableError(f"{name} is empty")
        return df
