import os

import pytest
from tokenizers import Tokenizer

from tests.llm import corpora


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    return corpora.write_tables(
        data_dir,
        corpora.make_edge_case_documents(),
        corpora.make_edge_case_pages(),
        corpora.make_edge_case_benchmark(),
    )


@pytest.fixture(scope="session")
def no_rows_dir(tmp_path_factory):
    return corpora.write_tables(tmp_path_factory.mktemp("no_rows"), [], [], [])


@pytest.fixture(params=["small_dir", "awkward_dir", "no_rows_dir"])
def any_dir(request):
    """Parametrize over regular tables, edge-case tables with conflicting extra columns, and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory that builds a documents DataFrame from texts."""
    return lambda *texts_and_sources: spark.createDataFrame(
        corpora.table(corpora.documents(*texts_and_sources))
    )


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that runs ``tokenizers`` on whole texts and appends EOS id 1 to each."""

    def encode(file_name, texts):
        tokenizer = Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], file_name)
        )
        encodings = tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
        return [[*encoding.ids, 1] for encoding in encodings]

    return encode
