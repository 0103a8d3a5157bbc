"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests import builders
from waferline.schema import CHIP_LIMITS_SCHEMA, PRODUCT_RULES_SCHEMA
from waferline.session import build_session
from waferline.sources.namespace import Namespace


@pytest.fixture(scope="session")
def spark():
    session = build_session(local_cores=3)
    session.sparkContext.setLogLevel("OFF")
    # Results are defined in UTC, so use a non-UTC session to catch time zone dependencies.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory):
    """Return a directory with the sf0.001 tables plus the rows from ``make_edge_case_rows``."""
    data_dir = tmp_path_factory.mktemp("odd")
    builders.write_inputs(
        data_dir, builders.make_edge_case_rows(), on_top_of=data_root / "sf0.001"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def rules(spark):
    return builders.make_df(spark, builders.RULES, PRODUCT_RULES_SCHEMA)


@pytest.fixture(scope="session")
def limits(spark):
    return builders.make_df(spark, builders.LIMITS, CHIP_LIMITS_SCHEMA)


@pytest.fixture
def namespace(spark):
    return Namespace.scratch(spark)


@pytest.fixture
def inbox(spark, tmp_path):
    return builders.LandingDirectory(spark, tmp_path / "inbox")
