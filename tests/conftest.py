"""A local session, the sample tables, and a switch that sends small tables down the large-data plans."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from loanweave import settings
from loanweave.sources.schemas import LABEL_COL, RAW_TABLES

_TABLES_ALLOWING_DUPLICATES = (
    "bureau",
    "bureau_balance",
    "installments_payments",
    "credit_card_balance",
    "pos_cash_balance",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to the dataset with 1,200 labelled applicants."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to the dataset with 12,000 labelled applicants."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Path to the dataset with 120 labelled applicants."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def untidy_dir(data_dir, tmp_path_factory) -> str:
    """Path to a copy of the sample dataset with synthetic nulls and duplicate rows injected."""
    output_dir = tmp_path_factory.mktemp("untidy")
    rng = np.random.default_rng(7)
    for name in (*RAW_TABLES, "backtest_scores", "model_nodes"):
        table = pq.read_table(Path(data_dir) / f"{name}.parquet")
        for i, field in enumerate(table.schema):
            if (
                name in RAW_TABLES
                and not field.name.startswith("sk_id_")
                and field.name != LABEL_COL
            ):
                with_nulls = pc.if_else(
                    rng.random(len(table)) < 0.03, pa.scalar(None, field.type), table[i]
                )
                table = table.set_column(i, field, with_nulls)
        if name in _TABLES_ALLOWING_DUPLICATES:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.05)]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def small_limits(spark) -> Iterator[None]:
    """Lower the size thresholds so that a few dozen rows exceed the single-task and broadcast limits."""
    overrides = {
        settings.ROWS_PER_TASK_KEY: 40,
        settings.BROADCAST_ROWS_KEY: 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(params=["small-data plan", "large-data plan"])
def either_plan(request) -> None:
    """Run a test once with the default limits and once with `small_limits`."""
    if request.param == "large-data plan":
        request.getfixturevalue("small_limits")
