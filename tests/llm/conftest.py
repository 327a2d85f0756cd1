"""Data directory and Spark configuration fixtures for the corpus tests."""

import pytest

from skyledger.runtime import SHUFFLE_PARTITIONS, setting
from tests.llm.corpus import write_edge_case_corpus


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    write_edge_case_corpus(sample_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use few partitions, since the inputs are tiny and Python stages add overhead per partition."""
    with (
        setting(spark, SHUFFLE_PARTITIONS, 3),
        setting(spark, "spark.sql.leafNodeDefaultParallelism", 2),
    ):
        yield
