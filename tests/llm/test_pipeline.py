"""All stages of the corpus pipeline over small tables."""

import os
import random

import pytest

import corpus_pipeline

from .conftest import words


def test_stages_keep_clean_documents_and_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "test_pipeline")
        assert docs.columns == first.columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.4 * counts[0]
    assert docs.select("text").distinct().count() == counts[-1]
    ids = corpus_pipeline.run(spark, folder)
    assert ids.count() == counts[-1] and ids.where("not round_trip").count() == 0


@pytest.fixture
def folder_of(spark, data_dir, tmp_path):
    """Write a folder of tables: the given documents and benchmark items, and no
    labels, so that every text passes as good."""
    def make(docs, items):
        schema = "doc_id bigint, _row_number string, text string, _ROW_NUMBER_ int, lang string"
        spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)
    return make


def test_odd_documents_from_end_to_end(spark, folder_of):
    """Missing ids and texts, repeated rows and ids, a long text, and columns
    named like those used within. All texts are made up for the test."""
    rng = random.Random(5)
    base, passage = words(rng, 200, 3000), words(rng, 12, 3000)
    changed = [*base[:100], "changed", *base[101:]]
    long = " ".join(words(rng, 200_000, 10**6))
    texts = [(1, " ".join(base)), (2, " ".join(changed)), (2, " ".join(changed)), (3, None), (4, ""), (None, None),
             (None, "no id"), (None, "no id"), (5, "one"), (5, "two"), (6, long), (7, long),
             (8, " ".join([*words(rng, 50, 3000), *passage])), (None, " ".join([*passage, "x"]))]
    folder = folder_of([(i, f"own {i}", text, n, None) for n, (i, text) in enumerate(texts)],
                       [("a", " ".join(passage)), ("b", None), ("c", "")])
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema == first.schema
    left = docs.collect()
    assert sorted((str(r[0]), (r.text or "")[:5]) for r in left) == sorted(
        [("1", " ".join(base)[:5]), ("4", ""), ("None", "no id"), ("5", "one"), ("5", "two"), ("7", long[:5])])
    assert all(r[1] == f"own {r[0]}" and texts[r[3]] == (r[0], r.text) for r in left)
    ids = corpus_pipeline.run(spark, folder)
    assert ids.count() == len(left) and ids.where("not round_trip").count() == 0


def test_no_documents(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([], [])).count() == 0
