"""Fixtures shared by all tests. ``TEST_DATA_DIR`` points to the directory containing ``sf0.001`` and ``sf0.01``."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadstone.common import limits
from loadstone.common.scratch import CHECKPOINT_DIR_SETTING
from loadstone.schema import LINE_SCHEMA
from loadstone.session import build_session
from tests.odd_tables import make_line_rows, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with daylight saving time exposes code that depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    settings |= {"spark.ui.showConsoleProgress": "false", "spark.log.level": "OFF"}
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, data_dir) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder, Path(data_dir))
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, data_dir) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(folder, Path(data_dir), empty=True)
    return str(folder)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples or dicts without starting Python workers."""

    def create_df(rows, ddl):
        schema = StructType.fromDDL(ddl)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture(scope="session")
def lines_of(frame):
    """Return a factory that builds a DataFrame of lines from a mapping of file names to lines."""
    return lambda lines_by_file: frame(make_line_rows(lines_by_file), LINE_SCHEMA)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Force large-table code paths on small data: disable broadcast joins and treat frequent keys as skewed."""
    configure(
        {
            limits.BROADCAST_BYTES: "-1",
            limits.ROWS_PER_TASK: "40",
            "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
