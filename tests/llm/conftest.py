import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    add_conflicting_columns,
)
from tests.support import frame
from tiermail.llm.tokenizer import DEFAULT_FILE


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    """Return the directory of sample tables used by these tests."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    """Load the reference tokenizer with the Hugging Face ``tokenizers`` library."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture
def odd_docs(large_spark):
    """Return ``EDGE_CASE_DOCUMENTS`` with conflicting columns, in the large-scale session."""
    return add_conflicting_columns(
        frame(large_spark, DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS)
    )


@pytest.fixture
def no_docs(spark):
    """Return an empty documents DataFrame."""
    return frame(spark, DOCUMENTS_SCHEMA, [])
