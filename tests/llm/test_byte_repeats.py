import hashlib
import random

import numpy as np
import pytest

from bookingflow.llm import byte_repeats
from bookingflow.llm.byte_repeats import anchored, without_repeated_bytes

SCHEMA = "doc_id long, text string, tag string, same string"


def expected(rows, width):
    """Removed bytes by looking up every string of ``width`` bytes in order."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - width + 1):
            if data[i:i + width] in seen:
                gone[i:i + width] = [True] * width
            seen.add(data[i:i + width])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages just below, at and above the width, repeat their own, or are periodic."""
    pick = random.Random(8)
    letters = lambda n: "".join(pick.choice("abcdé \n") for _ in range(n))
    passages = [letters(pick.choice([60, 95, 100, 101, 150, 700])) for _ in range(8)]
    out = [None, "", "short", "a" * 99, "a" * 100, "a" * 101, "a" * 5000, "ab" * 700, "xyz" * 80 + letters(50) + "xyz" * 60,
           passages[5] * 3, " ".join(passages) + " " + " ".join(passages)]
    for i in range(70):
        text = letters(pick.randrange(400))
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(text) + 1)
            text = text[:at] + pick.choice(passages)[pick.choice([0, 0, 3]):] + text[at:]
        out.append(text)
    out += out[-6:] + ["one more passage: " + passages[3]] * 3
    pick.shuffle(out)
    return list(enumerate(out, -3))


@pytest.mark.parametrize("width,slice_", [(100, 2**20), (100, 64), (7, 2**20)])
def test_removed_bytes_equal_a_plain_search(spark, rows, monkeypatch, width, slice_):
    monkeypatch.setattr(byte_repeats, "SLICE", slice_)
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = without_repeated_bytes(docs, width).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected(rows, width)
    assert all(hashlib.sha256(r.kept_bytes).hexdigest() == r.kept_sha256 for r in found if r.kept_bytes is not None)


def test_empty_table_repeated_rows_and_rows_without_an_id(spark, rows):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    assert without_repeated_bytes(docs.limit(0)).count() == 0
    twice = without_repeated_bytes(docs.union(docs)).collect()
    assert len(twice) == 2 * len(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in twice} == expected(rows, 100)
    text = "".join(map(str, range(100)))
    odd = spark.createDataFrame([(d, t, "x", "y") for d, t in [(None, text), (None, text), (4, text), (4, text + "!"), (9, text)]], SCHEMA)
    found = sorted((str(r.doc_id), r.n_bytes, r.n_removed) for r in without_repeated_bytes(odd).collect())
    assert found == [("4", 190, 0), ("4", 191, 0), ("9", 190, 190), ("None", 190, 0), ("None", 190, 0)]


def test_equal_strings_have_equal_anchors():
    data = np.random.default_rng(1).integers(97, 100, 400).astype(np.uint8).tobytes()
    def anchors(text):
        return np.concatenate([np.repeat(a, n) for a, _, n, _ in anchored(text, 100)])
    assert (anchors(data) == anchors(b"other" + data)[5:]).all() and len(anchors(data)) == 301
    assert not list(anchored(data[:99], 100))
