"""Exact copies against a plain grouping of the texts."""

import hashlib
import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from kilowatch.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from kilowatch.llm.queries import EXACT_COPIES_SQL, exact_copies

TEXTS = ["a", "a ", "A", "", None, "b\n", "b", "a", "é", "é", *["copy"] * 200, "x" * 100_000, "x" * 100_000]


def expected(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    return {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


@pytest.mark.parametrize("digest", [None, lambda text: F.substring(text, 1, 1)])
def test_groups(documents, digest):
    """Also with a poor digest that many different texts share."""
    options = {"digest": digest} if digest else {}
    rows = exact_duplicates(documents(TEXTS), **options).collect()
    assert len(rows) == len(TEXTS)
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected(TEXTS)


def test_query_equals_its_sql(spark, data_dir):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_dir, name)
        if os.path.isdir(folder):
            documents = duckdb.read_parquet(f"{folder}/documents.parquet")  # read by the SQL
            got = exact_copies(spark, folder)
            want = duckdb.sql(f"SELECT {', '.join(got.columns)} FROM ({EXACT_COPIES_SQL})").fetchall()
            assert documents and sorted(map(tuple, got.collect())) == sorted(want)


def test_empty_table_and_missing_ids(documents):
    assert exact_duplicates(documents(["a"]).limit(0)).count() == 0
    rows = exact_duplicates(documents([(None, "a"), (1, "a"), (None, "b")])).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.kept) for r in rows) == [
        ("1", "1", True), ("None", "1", False), ("None", "None", True)]


def test_one_row_of_each_text_stays_with_its_columns(documents):
    docs = documents(TEXTS)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({v[0] for v in expected(TEXTS).values()})


def test_one_row_stays_whatever_the_ids(documents):
    docs = documents([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c"), (2, "d"), (3, "d")])
    kept = drop_exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == [("1", "a"), ("2", "c"), ("3", "d"), ("None", "b")]
