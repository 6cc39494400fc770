import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import DOCUMENT_SCHEMA

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "lines",
    "words",
    "hash",
    "position",
    "node",
    "region",
    "group",
    "part",
    "score",
    "n",
    "ids",
)


@pytest.fixture(scope="session")
def table(spark):
    """Return a DataFrame factory that adds extra columns whose names collide with the operators' own."""

    def create_df(rows, schema=DOCUMENT_SCHEMA):
        return spark.createDataFrame(rows, schema).withColumns(
            {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
        )

    return create_df


@pytest.fixture(scope="session")
def corpus_folder(supplied_tables):
    return str(supplied_tables / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_folder):
    """Return the supplied documents as (doc_id, text) tuples."""
    return [
        (row.doc_id, row.text)
        for row in spark.read.parquet(f"{corpus_folder}/documents.parquet").collect()
    ]
