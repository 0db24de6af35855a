"""Shared fixtures: the Spark session and factories for small DataFrames."""

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftwell import schemas
from siftwell.session import build_session, temporary_settings

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("siftwell-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    """Simulate a large dataset by disabling AQE partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def frame(spark):
    """Build a DataFrame from tuples and a schema."""

    def create_df(rows, schema):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def lines(frame):
    """Build a DataFrame of lines from a single file, numbered from 0."""
    return lambda texts: frame(
        [(i, "a.json", text) for i, text in enumerate(texts)], schemas.NUMBERED_LINE
    )


@pytest.fixture
def reviews(frame):
    """Build a DataFrame of reviews from (url, score, post_time) tuples."""
    return lambda rows: frame([(*row, 0) for row in rows], schemas.REVIEW)
