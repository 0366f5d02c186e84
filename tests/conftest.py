import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.awkward import EdgeCaseShopGenerator
from tests.support.small_shop import TABLES
from tests.support.tables import write_tables
from tillhouse.session import session_builder
from tillhouse.sources.database import Transaction


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("tillhouse-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that fails the job after its nth write to a table, before commit."""

    @contextmanager
    def crash_after_write(table, nth=1):
        original_write = Transaction._write
        write_counter = count(1)

        def write_then_fail(transaction, written_table, *args, **kwargs):
            rows = original_write(transaction, written_table, *args, **kwargs)
            if written_table.name == table.name and next(write_counter) == nth:
                raise OSError("simulated crash")
            return rows

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(Transaction, "_write", write_then_fail)
            yield

    return crash_after_write


@pytest.fixture
def written(monkeypatch):
    """Record every DataFrame written as Parquet, including those materialized by `pin`."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


@pytest.fixture(scope="session")
def sample():
    """Return the path to the smallest generated dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_sample():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseShopGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def small_shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), TABLES)


@pytest.fixture
def own_shop(tmp_path):
    """Write an isolated copy of the small shop dataset for a test that modifies it."""
    return write_tables(tmp_path / "own", TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
