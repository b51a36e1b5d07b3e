"""The positional index against a plain search of every window."""

import random
import re

import pytest

from kilowatch.llm import decontaminate
from kilowatch.llm.decontaminate import drop_contaminated, find_contamination

from .conftest import words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def search(text, items, width):
    doc, hit, found = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        for k in range(max(len(item) - width + 1, 1) if item else 0):
            window = item[k:k + width]
            for i in range(len(doc) - len(window) + 1):
                if doc[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_against_plain_search(spark, documents, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "SHARD_BYTES", 2000)
    rng = random.Random(5)
    items = [(i, " ".join(words(rng, rng.choice([2, 4, 9, 25])))) for i in range(12)]
    items += [(20, None), (21, "?!"), (22, ""), (3, items[3][1]), (23, "Été w1, W2-w3")]
    texts = []
    for i in range(60):
        text = words(rng, rng.randrange(80))
        for _ in range(rng.randrange(3)):
            passage = (rng.choice(items)[1] or "").split()
            cut = rng.randrange(len(text) + 1)
            text[cut:cut] = passage[rng.randrange(3):]
        texts.append(rng.choice([" ", ", ", "\n"]).join(text))
    texts += [None, "", "été W1 w2 w3", "Été W1 w2 w3!", texts[5]]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(texts)
    index = decontaminate.build_index(docs)
    got = {r.doc_id: r for r in
           decontaminate.search_index(index, table, width=4, block_bytes=block_bytes).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_hit, r.item_ids) == search(text, items, 4)
        assert set(r.item_ids) <= set(r.near_ids)
        assert len({w for s in r.spans for w in range(s.first, s.end)}) == r.n_hit


def test_proximity(spark, documents):
    items = spark.createDataFrame([(1, "red green blue")], "item_id int, text string")
    docs = documents(["blue x x green x red", "blue x x x x x x green red", "red green", "red green blue"])
    got = {r.doc_id: (r.near_ids, r.n_hit) for r in find_contamination(docs, items, width=3, reach=5).collect()}
    assert got == {0: (["1"], 0), 1: ([], 0), 2: ([], 0), 3: (["1"], 3)}


def test_drop_and_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b c")], "item_id int, text string")
    docs = documents(["x a b c y", "a b x c", None])
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [1, 2]
    assert drop_contaminated(docs, items).columns == docs.columns
    unclear = documents([(None, "a b c"), (None, "a"), (1, "x a b c"), (1, "b")])
    assert sorted(r.text for r in drop_contaminated(unclear, items).collect()) == ["a", "b"]
    assert drop_contaminated(docs, items.limit(0)).count() == 3
    assert find_contamination(docs.limit(0), items).count() == 0


def test_equal_shards_stay_apart(spark, documents, monkeypatch):
    """However many blocks the items are sent in."""
    monkeypatch.setattr(decontaminate, "SHARD_BYTES", 10)
    items = spark.createDataFrame([(i, f"a b c{i}") for i in range(9)], "item_id int, text string")
    index = decontaminate.saved(decontaminate.build_index(documents([(1, "x a b c1 y"), (1, "x a b c1 y")])), "word_index")
    for block_bytes in (1 << 20, 40):
        found = decontaminate.search_index(index, items, width=3, block_bytes=block_bytes).collect()
        assert [(r.doc_id, r.n_hit, r.item_ids) for r in found] == [(1, 3, ["1"])] * 2
