"""Test helpers for running plans, comparing results with reference SQL and building inputs."""

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweir.functions.clock import MICROSECOND, TimeRangeSet
from clickweir.plans.registry import PLANS
from clickweir.plans.sql import load_statement
from clickweir.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS, TOPIC, count_schema
from clickweir.sources.stored import stream_files
from clickweir.streaming.consumer import Consumer, Schedule

START = datetime(2025, 3, 31)
PLANS_AT_A_TIME = 6
HELPER_VIEWS = (
    "decoded",
    "customer_events",
    "streamed_events",
    "archived_events",
    "product_moves",
)


def fixture_data_dir(scale: str) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def parametrize_plans(*names: str):
    return pytest.mark.parametrize("plan", names)


class ParallelPlanRunner:
    """Runs plans concurrently, since a single plan leaves most cores idle on small tables."""

    def __init__(self, spark: SparkSession, folder: Path, plans: Iterable[str]):
        # Start the callback server up front to avoid a race when threads launch their first streams.
        ensure_callback_server_started(spark.sparkContext._gateway)
        self._pool = ThreadPoolExecutor(PLANS_AT_A_TIME)

        def run_plan(plan: str) -> pa.Table:
            return PLANS[plan](spark.newSession(), str(folder)).toArrow()

        self._results = {
            plan: self._pool.submit(run_plan, plan) for plan in dict.fromkeys(plans)
        }
        self._database = duckdb.connect()
        for table in TABLE_SCHEMAS:
            path = folder / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            self._database.read_parquet(str(files)).create_view(table)
        for view in HELPER_VIEWS:
            self._database.execute(f"CREATE VIEW {view} AS {load_statement(view)}")

    def __enter__(self):
        return self

    def __exit__(self, *exc_info):
        self._pool.shutdown(cancel_futures=True)

    def database_with_result(self, plan: str) -> duckdb.DuckDBPyConnection:
        return self._database.register("result", self._results[plan].result())


def value(db: duckdb.DuckDBPyConnection, query: str):
    return db.sql(query).fetchall()[0][0]


def assert_no_rows(db: duckdb.DuckDBPyConnection, query: str) -> None:
    assert db.sql(query).limit(5).fetchall() == []


def assert_same_rows(db: duckdb.DuckDBPyConnection, actual: str, expected: str) -> None:
    """Assert that both queries return the same rows in any order, with a 1e-9 float tolerance."""
    actual_rows, expected_rows = (
        db.sql(f"FROM ({query}) ORDER BY ALL").fetchall()
        for query in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> list[int]:
    """Execute `df` and return `metric` for each plan node whose name starts with `node_prefix`."""
    df.collect()

    def walk_plan(plan) -> Iterator[int]:
        node_type = plan.getClass().getSimpleName()
        if plan.nodeName().startswith(node_prefix):
            yield plan.metrics().apply(metric).value()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(plan.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(plan.plan())
        for n in range(plan.children().size()):
            yield from walk_plan(plan.children().apply(n))

    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def count_row(user, minute, count, name="Kettle", action="view"):
    return user, 10, name, action, at(minute), at(minute + 10), count


def make_counts_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, rows, count_schema("bigint")).coalesce(1)


def spans(*minute_ranges: tuple[float, float]) -> TimeRangeSet:
    epoch = datetime(1970, 1, 1)
    return TimeRangeSet(
        [(at(bound) - epoch) // MICROSECOND for bound in bounds]
        for bounds in minute_ranges
    )


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def click(
    user: int | None, product: int | None, action: str | None, event_time: datetime
) -> bytes:
    event = {"user_id": user, "product_id": product, "action": action}
    return json.dumps({**event, "event_timestamp": event_time.isoformat()}).encode()


def view(minute, user=2, product=10):
    return click(user, product, "view", at(minute))


def cart(minute, user=2):
    return click(user, 10, "add_to_cart", at(minute))


def purchase(minute, user=2):
    return click(user, 10, "purchase", at(minute))


class FolderTopic:
    """A directory-backed fake Kafka topic with a checkpoint location for its consumer."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.path = folder / "topic"
        self.path.mkdir()
        self.checkpoint = str(folder / "checkpoint")
        self._sent = 0

    def send(self, *values: bytes | None) -> None:
        messages = enumerate(values, start=self._sent)
        rows = [(None, value, TOPIC, 0, offset, START, 1) for offset, value in messages]
        pq.write_table(
            arrow_table(rows, MESSAGE_SCHEMA), self.path / f"{self._sent}.parquet"
        )
        self._sent += len(values)

    def stream(self) -> DataFrame:
        return stream_files(self.spark, str(self.path), MESSAGE_SCHEMA)

    def run(self, consumer: Consumer, **schedule_options) -> None:
        """Consume all pending messages in a single micro-batch, then stop."""
        consumer.run(
            self.stream(),
            Schedule(self.checkpoint, state_partitions=2, **schedule_options),
        )


def with_injected_failure(consumer: Consumer, select_rows=lambda df: df) -> Consumer:
    """Return a consumer that writes the rows chosen by `select_rows` (default: all), then fails."""

    def failing_sink(df, batch):
        consumer.sink(select_rows(df), batch)
        raise RuntimeError("planned crash")

    return replace(consumer, sink=failing_sink)


def crash_after_writing(
    topic: FolderTopic, consumer: Consumer, select_rows=lambda df: df
) -> None:
    with pytest.raises(StreamingQueryException, match="planned crash"):
        topic.run(with_injected_failure(consumer, select_rows))
