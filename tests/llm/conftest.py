import os

import pytest

from tillcast.llm.queries import read_table


@pytest.fixture(scope="session")
def corpus_folder():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def corpus(spark, corpus_folder):
    """Sample documents keyed by ``doc_id``."""
    return {
        row.doc_id: row
        for row in read_table(spark, corpus_folder, "documents").collect()
    }


@pytest.fixture(scope="session")
def quality(spark, corpus_folder):
    """Quality labels for the sample documents, keyed by ``doc_id``."""
    return {
        row.doc_id: row.quality
        for row in read_table(spark, corpus_folder, "labels").collect()
    }
