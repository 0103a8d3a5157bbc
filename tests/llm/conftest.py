"""Fixtures for the corpus tests."""

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.llm.corpora import DOCS_SCHEMA


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples, using ``DOCS_SCHEMA`` by default."""

    def make_df(rows, ddl=DOCS_SCHEMA):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return make_df


@pytest.fixture
def shuffled_joins(spark):
    """Force multi-partition shuffle joins so that small tables are joined like large ones."""
    overrides = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)
