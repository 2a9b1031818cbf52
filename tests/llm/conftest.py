import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, read_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(small_data, tmp_path_factory):
    """The small corpus and its labels, plus the edge-case rows."""
    labels = read_rows(small_data, "labels", ["doc_id", "quality"])
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [*read_rows(small_data), *EDGE_CASE_ROWS],
        labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [])
