"""Quality and language classifiers by held-out accuracy, and on odd rows."""

import os
import zlib

import numpy as np
import pytest

from kilowatch.llm.language import identify_languages, train_languages
from kilowatch.llm.quality import Trees, drop_low_quality, fit_trees, score_quality, train_quality
from kilowatch.llm.queries import document_languages, document_quality

ODD = [None, "", " \n", "12 %%", "日本語のテキスト", "a", "word " * 50_000]


def folds(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def test_held_out_quality(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = {r.doc_id: r for r in document_quality(spark, folder).collect()}
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (folds(i, 5) == 0) and r.predicted == (r.score >= 0.3) for i, r in rows.items())
    held_out = [(rows[r.doc_id].predicted, r.quality) for r in labels if rows[r.doc_id].held_out]
    assert np.mean([a == b for a, b in held_out]) > 0.95


def test_held_out_languages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = {r.doc_id: r for r in document_languages(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()
    assert len(rows) == len(docs)
    assert all(r.held_out == (folds(i, 3) == 1) and 0 <= r.score <= 1 for i, r in rows.items())
    held_out = [rows[r.doc_id].lang_pred == r.lang for r in docs if rows[r.doc_id].held_out]
    assert np.mean(held_out) > 0.97


def test_flat_trees_equal_a_walk_down_each_tree():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(400, 5)).astype(np.float32)
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(int)
    model = fit_trees(rows, labels, np.ones(400), n_trees=30, depth=3)

    def walk(row):
        odds = model.base
        for features, thresholds, leaves in zip(model.features, model.thresholds, model.leaves):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            odds += leaves[node - len(features)]
        return 1 / (1 + np.exp(-odds))

    scores = model.score(rows)
    assert np.allclose(scores, [walk(r) for r in rows])
    assert np.mean((scores > 0.5) == labels) > 0.9
    assert len(model.score(rows[:0])) == 0


def test_odd_texts(spark, documents):
    docs = documents(ODD)
    labels = spark.createDataFrame([(5, 1), (6, 0), (None, 1), (1, None)], "doc_id bigint, label int")
    model = train_quality(docs, labels)
    assert isinstance(model, Trees)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1]
    kept = drop_low_quality(docs, model, threshold=0.0)
    assert kept.columns == docs.columns and kept.count() == len(ODD)
    assert score_quality(docs.limit(0), model).count() == 0
    unlabelled = train_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, unlabelled).collect()} == {0.5}


@pytest.mark.parametrize("learned", [True, False])
def test_texts_without_letters_have_no_language(spark, documents, learned):
    known = documents(["the cat and the dog", "der Hund und die Katze", None]).drop("lang")
    known = known.selectExpr("*", "element_at(array('en', 'de', 'fr'), cast(doc_id + 1 as int)) as lang")
    model = train_languages(known if learned else known.limit(0))
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(documents(ODD), model).collect()}
    assert [got[i] for i in range(4)] == [("und", 0.0)] * 4
    assert all((got[i][0] in ("en", "de", "fr")) == learned for i in (4, 5, 6))
    assert identify_languages(documents(ODD).limit(0), model).count() == 0
