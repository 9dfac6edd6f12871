"""The signature-tree join against all pairs of made-up texts."""

import numpy as np
import pytest

from feedsketch.llm import jaccard_join
from feedsketch.llm.jaccard_join import PartKeys, SignatureTree, similar_documents

SCHEMA = "doc_id long, text string, label string"


def shingle_set(text, size):
    words = (text or "").lower().split()
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def smallest_reachable(sets, near, whole):
    label = list(range(len(sets)))
    for i, left in enumerate(sets):
        for j in range(i):
            both = len(left & sets[j])
            if both and whole * both >= near * (len(left) + len(sets[j]) - both) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def varied_texts(random, groups, copies, longest):
    texts = []
    for _ in range(groups):
        words = [f"w{n}" for n in random.integers(0, 300, random.integers(4, longest))]
        for _ in range(random.integers(1, copies)):
            changed = list(words)
            for _ in range(random.integers(0, 4)):
                changed[random.integers(len(changed))] = f"x{random.integers(5)}"
            texts.append(" ".join(changed[random.integers(0, 2):]))
    return texts


@pytest.mark.parametrize("share", [(9, 10), (4, 5)])
def test_similar_sets_have_a_key_in_common(share):
    random, keys = np.random.default_rng(5), PartKeys(share)
    for size in [*range(2, 60), 200, 3000]:
        pool = random.integers(0, 1 << 63, 2 * size, dtype="u8")
        for _ in range(20):
            # The most that two similar sets can differ in, dealt at random.
            apart = (2 * size * (share[1] - share[0])) // (share[1] + share[0])
            left = np.unique(pool[:size])
            gone = random.integers(0, apart // 2 + 1)
            right = np.unique(np.concatenate([pool[gone:size], pool[size:size + apart - gone]]))
            both = len(np.intersect1d(left, right))
            if both < size and both * share[1] >= share[0] * (len(left) + len(right) - both):
                assert set(keys.of(left)) & set(keys.of(right))


def test_join_equals_all_pairs(spark):
    texts = varied_texts(np.random.default_rng(6), 40, 8, 90) + [None, "", " \t", "one", "One", "one two", "a b c " * 3000, "a b c " * 2999]
    found = similar_documents(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), 3, (9, 10)).collect()
    sets = [shingle_set(t, 3) for t in texts]
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in enumerate(sets)}
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(smallest_reachable(sets, 9, 10)))


def test_families_cut_into_several_trees(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TREE_SHINGLES", 400)
    texts = varied_texts(np.random.default_rng(7), 3, 60, 60)
    found = similar_documents(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), 3, (9, 10)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(smallest_reachable([shingle_set(t, 3) for t in texts], 9, 10)))


def test_tree_with_several_levels():
    random = np.random.default_rng(8)
    base = random.integers(0, 1 << 63, 60, dtype="u8")
    sets = [np.unique(np.concatenate([base[random.permutation(60)[:random.integers(50, 60)]], random.integers(0, 1 << 63, 2, dtype="u8")])) for _ in range(1200)]
    labels = SignatureTree(sets, np.arange(1200), (4, 5)).connect()
    assert labels.tolist() == smallest_reachable([set(s.tolist()) for s in sets], 4, 5)


def test_repeated_missing_ids_and_no_rows(spark):
    text = "a text of some more than ten words that is here more than once as it is"
    docs = spark.createDataFrame([(3, text, "x"), (3, text, "x"), (2, text, "x"), (None, text, "x"), (4, None, "x")], SCHEMA)
    found = similar_documents(docs, 3, (9, 10)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (2, 2), (3, 2), (3, 2), (4, 4)]
    assert similar_documents(docs.limit(0)).collect() == []
