"""Shared fixtures for the LLM corpus tests."""

import random

import pytest

from lockstep.llm.corpus import vocabulary_path
from lockstep.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return vocabulary_path(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def piece_vocabulary() -> str:
    return vocabulary_path(PIECE_VOCABULARY)
