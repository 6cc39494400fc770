import os
from pathlib import Path

import pytest

from pricelens.session import get_session
from tests.small_shop import Shop, build_edge_case_shop

pytest.register_assert_rewrite("tests.compare", "tests.brute_force.promises")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="built,sf0.001",
        help="comma-separated sets of tables on which every job is checked: built, empty, or a folder in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "table_set" in metafunc.fixturenames:
        metafunc.parametrize(
            "table_set",
            metafunc.config.getoption("--tables").split(","),
            scope="module",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone far from UTC to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_session("pricelens tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def built_tables(tmp_path_factory):
    return build_edge_case_shop().write(tmp_path_factory.mktemp("built"))


@pytest.fixture(scope="session")
def supplied_tables():
    """Return the root directory of the supplied test datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def folder(table_set, built_tables, supplied_tables, tmp_path_factory):
    if table_set == "empty":
        return Shop().write(tmp_path_factory.mktemp("empty"))
    return built_tables if table_set == "built" else str(supplied_tables / table_set)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "not" / "there yet")


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over the string column ``value``, preserving input order."""

    def evaluate_expression(expression, values):
        df = spark.createDataFrame(
            list(enumerate(values)), "position int, value string"
        )
        return [
            value for _, value in sorted(df.select("position", expression).collect())
        ]

    return evaluate_expression
