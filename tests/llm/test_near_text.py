import random

import numpy as np

from bookingflow.llm import near_text
from bookingflow.llm.near_text import drop_near_duplicates, least_matches, near_duplicate_groups, shingles, signature

SCHEMA = "doc_id long, text string, node string, label string"


def expected(rows, percent):
    """Smallest reachable id by comparing all pairs."""
    sets = {}
    for doc, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        width = min(5, len(words))
        sets[doc] = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()
    root = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in sets}


def corpus():
    """Made-up texts: groups of edited copies, chains of edits, exact copies and odd rows."""
    pick, rows = random.Random(4), []
    for group in range(12):
        words = [f"w{pick.randrange(5000)}" for _ in range(pick.choice([6, 40, 120]))]
        for _ in range(12):
            if group % 3:
                copy = list(words)
            else:
                copy = words = list(words)
            for _ in range(pick.randrange(3)):
                copy[pick.randrange(len(copy))] = f"x{pick.randrange(5000)}"
            rows.append(" ".join(copy))
    rows += [None, "", " \n", "Two words", "two WORDS", "É é", "é é", rows[0].upper(), rows[0], "same " * 3000]
    pick.shuffle(rows)
    return list(enumerate(rows))


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_text, "OUTSIDE", 3)
    monkeypatch.setattr(near_text, "MEMBERS", 5)
    rows = corpus()
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    for percent in (85, 80):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, percent / 100).collect()}
        assert found == expected(rows, percent)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(5, text, "a", "b"), (3, text, "a", "b"), (4, "other", "a", "b"), (9, None, "a", "b")], SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [3, 4, 9]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    assert near_duplicate_groups(docs.union(docs)).count() == 8


def test_rows_without_an_id_stay(spark):
    text = " ".join(map(str, range(30)))
    rows = [(None, text), (None, text), (None, "other"), (None, None), (5, text), (7, text)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    assert sorted(map(str, drop_near_duplicates(docs).select("doc_id", "text").collect())) == sorted(
        map(str, docs.where("doc_id is null or doc_id = 5").select("doc_id", "text").collect()))
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert found == {(None, None, True), (5, 5, True), (7, 5, False)}


def test_sequential_comparison_misses_few_pairs():
    rng, missed = np.random.default_rng(2), 0
    for _ in range(400):
        common = rng.integers(0, 2**63, 850).astype(np.uint64)
        a, b = (np.unique(np.r_[common, rng.integers(0, 2**63, 75).astype(np.uint64)]) for _ in "ab")
        x, y = signature(a)[None], signature(b)[None]
        missed += len(near_text.may_reach(x, y, 0.85, 1e-4)) == 0
    assert missed == 0 and least_matches(0.85, 1e-4)[-1] > 85
    assert len(shingles("a b c d e f")) == 2


def test_miss_rate_at_the_least_similarity():
    rng, missed, pairs = np.random.default_rng(7), 0, 6000
    for _ in range(pairs):
        common, own = rng.integers(0, 2**63, 340).astype(np.uint64), rng.integers(0, 2**63, (2, 30)).astype(np.uint64)
        x, y = (signature(np.r_[common, part])[None] for part in own)
        missed += len(near_text.may_reach(x, y, 0.85, 1e-3)) == 0
    assert missed <= 15  # 6 would be the chosen rate
