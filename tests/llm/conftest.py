"""Shared tokenizer and edge-case document fixtures for the text operator tests."""

import os
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_DOCS, documents
from wickline.llm.jobs import BYTE_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer_path(tokenizer_dir) -> str:
    return str(tokenizer_dir / BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def awkward(spark):
    return documents(spark, EDGE_CASE_DOCS)


@pytest.fixture(scope="session")
def stored_awkward(spark, awkward, tmp_path_factory):
    """Read edge-case documents from Parquet, so any shuffle in a plan comes from the operator."""
    path = str(tmp_path_factory.mktemp("awkward") / "documents")
    awkward.write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
