"""Shared pytest fixtures for the Spark session and test data."""

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from fareloom.session import build_session
from tests.odd_rows import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session. The process runs in UTC so collected timestamps compare with naive datetimes."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # The tests run many tiny jobs, for which the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Provide a copy of the smallest dataset, with edge-case rows added to each table."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture
def files_read(spark, monkeypatch) -> list[str]:
    """Record the input files of every Parquet write and collect, listing a file once per action that reads it."""
    input_files = []
    dataframe_class = type(spark.range(0))
    original_parquet = DataFrameWriter.parquet
    original_collect = dataframe_class.collect

    def spy_parquet(writer, *args, **kwargs):
        input_files.extend(writer._df.inputFiles())
        original_parquet(writer, *args, **kwargs)

    def spy_collect(df):
        input_files.extend(df.inputFiles())
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(dataframe_class, "collect", spy_collect)
    return input_files
