import hashlib
import math
import random
import re
import zlib

import pytest

from bookingflow.llm.resampling import feature_buckets, nth_highest, resampled

SCHEMA = "doc_id long, text string, score string, rank string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def expected(docs, target, percent, least, buckets, longest, seed):
    """The definition, document by document."""
    def counts(texts):
        out = [0] * buckets
        for text in texts:
            for f in features(text, longest)[0]:
                out[zlib.crc32(f.encode()) % buckets] += 1
        return out
    s, t = counts(x for _, x in docs), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    out, order = {}, []
    for doc, text in docs:
        own, n = features(text, longest)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in own)
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [len(own), weight, score, None]
        if n >= least:
            order.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(order)[:percent * len(order) // 100], 1):
        out[doc][3] = rank
    return {doc: tuple(x) for doc, x in out.items()}


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: random words from two vocabularies, and odd rows."""
    pick = random.Random(3)
    rows = [" ".join(f"{pick.choice('abAB')}{pick.randrange(300)}" for _ in range(pick.randrange(60))) for _ in range(400)]
    rows += [None, "", " \n!", "É é ÉTÉ été_x 12-3", "same " * 20_000, rows[0], rows[0], "don't\x7fstop\tZZ"]
    pick.shuffle(rows)
    return list(enumerate(rows, -5)), ["a1 a2 a3 " * 30, None, "b7 été"]


@pytest.mark.parametrize("longest,buckets,percent", [(1, 10_000, 10), (2, 50, 33), (1, 1, 100)])
def test_draw_equals_its_definition(spark, corpus, longest, buckets, percent):
    rows, target = corpus
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampled(docs, goal, percent, 20, buckets, longest).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == \
        expected(rows, target, percent, 20, buckets, longest, 2024)


def test_empty_tables_repeated_rows_and_rows_without_an_id(spark, corpus):
    rows, target = corpus
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    assert resampled(docs.limit(0), goal).count() == 0
    assert resampled(docs, goal.limit(0)).count() == len(rows)
    long_enough = sum(features(t, 1)[1] >= 20 for _, t in rows)
    twice = resampled(docs.union(docs), goal, 25)
    ranks = sorted(r["rank"] for r in twice.where("rank is not null").collect())
    assert twice.count() == 2 * len(rows) and ranks == list(range(1, 25 * 2 * long_enough // 100 + 1))
    without = spark.createDataFrame([(None, "word " * 30, "x", "y")] * 3 + [(1, "word " * 30, "x", "y")], SCHEMA)
    assert [r.doc_id for r in resampled(without, goal, 100).where("rank is not null").collect()] == [1]


def test_bisection_finds_the_nth_highest(spark):
    pick = random.Random(1)
    values = [pick.choice([pick.randrange(-2**62, 2**62), pick.randrange(5), -2**63, 2**63 - 1]) for _ in range(200)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for n in (1, 2, 77, 200):
        assert nth_highest(rows, "v", n) == sorted(values, reverse=True)[n - 1]
    assert len(feature_buckets("a b c", 10, 3)[0]) == 6
