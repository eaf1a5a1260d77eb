import os

import pyarrow.parquet as pq
import pytest

from tests import brute_force, odd_tables
from tonemill.models.tokenizer import Tokenizer
from tonemill.session import create_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        # Use small Arrow batches so that even small tables cross batch boundaries.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    # Allow one retry per task so that tests can inject task failures.
    session = create_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir):
    """Directory of small edge-case tables with nulls, ties, duplicates and adversarial texts."""
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"), small_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    """Directory containing the stored model and empty input tables."""
    return odd_tables.write_all_tables(
        tmp_path_factory.mktemp("empty"), small_dir, empty=True
    )


@pytest.fixture(scope="session")
def tokenizer(small_dir):
    return Tokenizer(pq.read_table(f"{small_dir}/bpe_vocab.parquet"))


@pytest.fixture(scope="session")
def slow_model(small_dir):
    return brute_force.ReferenceModel(small_dir)
