"""The similarity join against a comparison of all pairs."""

import random

import pytest

from kilowatch.llm import near_duplicates as join
from kilowatch.llm.components import components
from kilowatch.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicates,
    prefix_length,
    sketch,
    trees_for_whole_paths,
)

from .conftest import words


def expected(texts, n=5, threshold=0.8):
    sets = []
    for text in texts:
        w = (text or "").lower().replace(",", " ").split()
        sets.append({tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set())
    links = {i: set() for i in range(len(texts))}
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= threshold * len(a | sets[j]):
                links[i].add(j)
                links[j].add(i)
    result = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        result[i] = (min(seen), len(links[i]))
    return result


@pytest.mark.parametrize("block", [256, 4])
def test_against_all_pairs(documents, block):
    """With small blocks, large groups are compared in many tasks."""
    rng = random.Random(8)
    texts = [None, "", "?", "a b", "A, b", "a b c", *["the the the"] * 3]
    for size in (1, 1, 2, 3, 25):
        base = words(rng, 150, 1000)
        for _ in range(size):
            text = list(base)
            for _ in range(rng.choice([0, 1, 2, 3])):
                text[rng.randrange(len(text))] = "new%d" % rng.randrange(10**6)
            texts += [" ".join(text)] * rng.choice([1, 1, 3])
    got = {r.doc_id: (r.class_id, r.n_links)
           for r in near_duplicates(documents(texts), recall=0.9999999, block=block).collect()}
    assert got == expected(texts)


def test_default_recall_near_the_threshold(documents, monkeypatch):
    """Among pages of one template, which are loosely similar and so matched by
    whole paths, nearly every pair close above the threshold is found, and no
    other."""
    lengths = []
    monkeypatch.setattr(join, "sketch", lambda *a: lengths.append(a[3]) or sketch(*a))
    rng = random.Random(5)
    frame = words(rng, 100, 10**6)
    texts = []
    for _ in range(400):
        page = frame + words(rng, 40, 10**6)
        other = list(page)
        for place in rng.sample(range(5, 135), 3):
            other[place] = "new%d" % rng.randrange(10**6)
        texts += [" ".join(page), " ".join(other)]
    want = expected(texts)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(documents(texts)).collect()}
    assert lengths == [3, 8]
    linked = {i for i, (_, n) in want.items() if n}
    assert len(linked) > 600
    found = {i for i in linked if got[i] == want[i]}
    assert len(found) >= 0.995 * len(linked)
    assert all(got[i] == want[i] for i in want.keys() - linked)


def test_first_of_each_class_stays(documents):
    text = " ".join(words(random.Random(1), 200, 1000))
    docs = documents([(7, text), (3, text + " more"), (3, text + " more"), (5, "other"), (7, "same id"), (None, text),
                      (9, None), (9, None)])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "5", "7", "9", "9"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_prefix_is_shortened_to_the_target_recall():
    length = prefix_length(0.8, 10, 8, 0.999)
    missed = (1 - 0.8 ** length) ** 10
    assert missed <= 0.001 < (1 - 0.8 ** (length + 1)) ** 10
    more = trees_for_whole_paths(0.8, 10, length, 8, 0.999)
    assert missed + (1 - 0.8 ** 8) ** more <= 0.001 < missed + (1 - 0.8 ** 8) ** (more - 1)


def test_components(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(200, i) for i in range(201, 260)]
    rng.shuffle(chain)
    links = spark.createDataFrame(chain + star + [(5, 5), (9, 8), (8, 9)], "a bigint, b bigint")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 200 for i in range(200, 260)}, 8: 8, 9: 8}
