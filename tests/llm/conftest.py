"""Shared fixtures for the corpus data directories."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Small corpus of edge cases."""
    return corpus.write_tables(
        tmp_path_factory.mktemp("odd corpus"), corpus.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    """Corpus in which every table exists but is empty."""
    return corpus.write_tables(tmp_path_factory.mktemp("empty corpus"), {})


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
