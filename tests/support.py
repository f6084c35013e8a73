"""Test helpers for on-disk and in-memory datasets and for row comparison."""

import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleetspark.sources.schemas import SCHEMAS


def get_sample_folder(scale_factor: str) -> Path:
    """Return the sample data directory for a scale factor, or skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows to Parquet using the table's declared schema. Missing fields are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write all input tables. Any table missing from ``tables`` is written empty."""
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, ()))
    return output_dir


def wreck(path: Path) -> None:
    """Zero out a file, preserving its size and timestamps, so a test can verify that it is never read."""
    file_stat = path.stat()
    path.write_bytes(bytes(file_stat.st_size))
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def create_embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL for a new in-memory Derby database embedded in Spark's JVM. No port is opened."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the final physical plan of every query and write run by this thread and its helper threads.

    The yielded list is populated when the context exits.
    """
    plans = []
    with _capture_executions(spark) as executions:
        yield plans
    for execution in executions:
        plan_tree, *operators = re.split(
            r"\n+(?=\(\d+\) )", execution.physicalPlanDescription()
        )
        final_plan = plan_tree.partition("== Initial Plan ==")[0]
        plans.append(
            "\n".join(
                operator for operator in operators if operator.split()[0] in final_plan
            )
        )


@contextmanager
def rows_scanned(spark: SparkSession) -> Iterator[Callable[[str], int]]:
    """Yield a function that counts the rows scanned from paths containing a given substring.

    Counts are only available after the context exits.
    """
    scans, store = [], spark._jsparkSession.sharedState().statusStore()
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with _capture_executions(spark) as executions:
        yield lambda substring: sum(
            count for description, count in scans if substring in description
        )
    for execution_id in (execution.executionId() for execution in executions):
        metric_values = {
            entry._1(): entry._2()
            for entry in _iter_scala_collection(store.executionMetrics(execution_id))
        }
        for node in (
            node
            for node in _iter_scala_collection(store.planGraph(execution_id).allNodes())
            if node.name().startswith("Scan")
        ):
            row_metrics = (
                metric
                for metric in _iter_scala_collection(node.metrics())
                if metric.name() == "number of output rows"
            )
            scans += [
                (
                    node.desc(),
                    int(
                        metric_values.get(metric.accumulatorId(), "0").replace(",", "")
                    ),
                )
                for metric in row_metrics
            ]


@contextmanager
def _capture_executions(spark: SparkSession) -> Iterator[list]:
    captured, job_description = [], uuid.uuid4().hex
    spark.sparkContext.setJobDescription(job_description)
    try:
        yield captured
    finally:
        spark.sparkContext.setJobDescription(None)
    spark._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    captured += [
        execution
        for execution in _iter_scala_collection(executions)
        if execution.description() == job_description
    ]


def _iter_scala_collection(collection) -> Iterator:
    """Iterate over a Scala collection."""
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()


def load_schema_contracts() -> dict[str, str]:
    """Load the output columns and types that consumers depend on, keyed by query name."""
    lines = Path(__file__).with_name("query_columns.txt").read_text().splitlines()
    return dict(line.split(": ") for line in lines)


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(
    actual: list[dict], expected: Iterable[dict], ignore: Iterable[str] = ()
) -> None:
    """Assert that rows match on the columns of ``actual``, ignoring row order and float rounding errors."""
    expected = list(expected)
    assert len(actual) == len(expected)
    columns = [name for name in (actual[0] if actual else ()) if name not in ignore]

    def project_and_sort(rows: list[dict]) -> list[dict]:
        projected = [{name: row[name] for name in columns} for row in rows]
        return sorted(
            projected,
            key=lambda row: [(value is None, value) for value in row.values()],
        )

    for actual_row, expected_row in zip(
        project_and_sort(actual), project_and_sort(expected)
    ):
        within_tolerance = {
            name: expected_row[name]
            for name, value in actual_row.items()
            if isinstance(value, float)
            and expected_row[name] is not None
            and math.isclose(value, expected_row[name], abs_tol=1e-9)
        }
        assert actual_row | within_tolerance == expected_row


@dataclass
class Dataset:
    """A directory of Parquet tables and the Spark session used to query them."""

    spark: SparkSession
    folder: Path
    pool: ThreadPoolExecutor
    plans: dict[object, str] = field(default_factory=dict)
    columns: dict[object, str] = field(default_factory=dict)
    _answers: dict[object, Future] = field(default_factory=dict)

    @cached_property
    def tables(self) -> dict[str, list[dict]]:
        return {
            name: pq.read_table(self.folder / f"{name}.parquet").to_pylist()
            for name in SCHEMAS
        }

    def select(self, sql: str) -> list[dict]:
        """Run a SQL statement against the tables in DuckDB and return the result rows."""
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(
                    str(self.folder / f"{name}.parquet")
                ).create_view(name)
            result = connection.execute(sql)
            columns = [name for name, *_ in result.description]
            return [dict(zip(columns, row)) for row in result.fetchall()]

    def start(self, queries: Iterable) -> None:
        """Submit queries to run concurrently, since planning dominates their runtime on small tables."""
        for query in queries:
            if query not in self._answers:
                self._answers[query] = self.pool.submit(self._run, query)

    def answer(self, query) -> list[dict]:
        self.start([query])
        return self._answers[query].result()

    def _run(self, query) -> list[dict]:
        result_df = query(self.spark, str(self.folder))
        rows = collect_as_dicts(result_df)
        self.columns[query] = ", ".join(map(" ".join, result_df.dtypes))
        self.plans[query] = result_df._jdf.queryExecution().sparkPlan().toString()
        return rows
