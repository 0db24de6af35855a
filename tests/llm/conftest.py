import pytest

from tests.llm.support import DOCUMENT_SCHEMA


@pytest.fixture
def documents(frame):
    """Build a DataFrame of documents, numbered from 0 and coalesced to two partitions."""
    return lambda texts: frame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(2)
