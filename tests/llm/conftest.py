import pytest

from tests.llm.corpora import read_rows


@pytest.fixture(scope="session")
def sample(data_dir):
    """Directory containing a sample dataset of a few hundred documents."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(sample):
    return dict(read_rows(sample, "documents", "doc_id", "text"))
