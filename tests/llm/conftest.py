"""Tables of documents, pages and labels that the tests of this folder read."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tables(sf001) -> str:
    return sf001


@pytest.fixture(scope="session")
def llm_documents(spark, tables):
    return spark.read.parquet(os.path.join(tables, "documents.parquet"))
