"""Small document tables that the tests build."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a document table, with extra columns whose names operators use
    internally, from texts or (doc_id, text) pairs."""
    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, "en", "s", 1, "x") for i, t in rows],
            "doc_id bigint, text string, lang string, source string, size int, digest string").repartition(3)
    return make


def words(rng: random.Random, n: int, vocabulary: int = 40) -> list[str]:
    """Invented words, skewed towards a few."""
    return [f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n)]
