import hashlib
import random

from bookingflow.llm.repeats import window_anchors, window_hashes, without_repeats, word_hashes

SCHEMA = "doc_id long, text string, first string, hash string"


def expected(rows, width):
    first, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - width + 1):
            if first.setdefault(tuple(words[i:i + width]), doc) < doc:
                gone[i:i + width] = [True] * width
        kept = b" ".join([w for w, g in zip(words, gone) if not g])
        out[doc] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_removed_words_equal_a_plain_search(spark):
    pick = random.Random(6)
    passages = [[f"p{pick.randrange(900)}" for _ in range(pick.choice([49, 50, 51, 130]))] for _ in range(6)]
    rows = [None, "", "one two", "to " * 400, "to " * 300, " ".join(passages[1]), "Word " * 60, "word " * 60]
    for i in range(60):
        words = [f"w{pick.randrange(3000)}" for _ in range(pick.randrange(150))]
        at = pick.randrange(len(words) + 1)
        rows.append("\n".join(words[:at] + pick.choice(passages) + words[at:]) if i % 3 else " ".join(words))
    rows += rows[-5:]
    rows = list(enumerate(rows))
    pick.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    for width in (50, 7):
        found = without_repeats(docs, width).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected(rows, width)
        assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in found if r.kept_text is not None)
    assert without_repeats(docs.limit(0)).count() == 0
    assert without_repeats(docs.union(docs)).count() == 2 * len(rows)


def test_equal_windows_share_hash_and_anchor():
    words = [str(i).encode() for i in range(90)]
    a, b = word_hashes(words), word_hashes([b"x"] * 13 + words)
    assert (window_hashes(a, 50) == window_hashes(b, 50)[13:]).all() and len(window_hashes(a, 50)) == 41
    assert (window_anchors(a, 50) == window_anchors(b, 50)[13:]).all() and len(window_anchors(a, 50)) == 41
    assert len(set(window_anchors(a, 50).tolist())) < 10 and not len(window_anchors(a[:49], 50))
