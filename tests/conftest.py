import os
import re
from pathlib import Path

import pytest

from lotflow import schemas
from lotflow.ready_made import get_all_queries
from lotflow.session import build_session
from lotflow.sources import filesystem
from lotflow.sources.inputs import InputTables
from lotflow.sources.warehouse import Warehouse
from tests.builders import MANY_PARTITIONS, Stop, write_tables
from tests.comparing import to_arrow_table
from tests.odd_rows import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session's time zone, so the tests avoid UTC.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("lotflow-tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark):
    """Create a DataFrame with a named table's schema from tuples or partial dicts."""

    def create_df(name, rows):
        schema = schemas.TABLE_SCHEMAS[name]
        return spark.createDataFrame(to_arrow_table(rows, schema), schema)

    return create_df


@pytest.fixture
def warehouse_over(spark, tmp_path_factory):
    """Open a new warehouse backed by an input directory or by tables given as rows."""

    def open_warehouse(folder=None, **tables):
        input_dir = folder or write_tables(tmp_path_factory.mktemp("inputs"), **tables)
        return Warehouse(
            InputTables(spark, input_dir), str(tmp_path_factory.mktemp("state"))
        )

    return open_warehouse


@pytest.fixture
def ask(spark, tmp_path):
    """Run a predefined query against tables given as rows."""
    return lambda name, **tables: get_all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


@pytest.fixture
def stop_once(monkeypatch):
    """Inject a failure into the next write to a table, just before or just after its commit."""
    create_marker = filesystem.create_marker

    def inject_failure(table_name, after_commit=False):
        def failing_create_marker(spark, path):
            is_target = f"/{table_name}/" in path
            if after_commit or not is_target:
                create_marker(spark, path)
            if is_target:
                monkeypatch.setattr(filesystem, "create_marker", create_marker)
                raise Stop(table_name)

        monkeypatch.setattr(filesystem, "create_marker", failing_create_marker)

    return inject_failure


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    configure(MANY_PARTITIONS)


@pytest.fixture
def shuffled_columns(capsys):
    """Return the input column list, as a string, of each shuffle in a DataFrame's plan."""

    def get_shuffle_inputs(df):
        df.explain("formatted")
        return re.findall(r"\) Exchange\s+Input \[\d+\]: (.*)", capsys.readouterr().out)

    return get_shuffle_inputs
