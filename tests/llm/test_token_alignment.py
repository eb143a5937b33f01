import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from bookingflow.llm.token_alignment import aligned, token_alignment

SCHEMA = "doc_id long, text string, row string, a string"


def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    level.encode_special_tokens = True
    return level, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def byte_of():
    """The byte that each character of a byte-level token stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def expected(rows):
    """Ends compared as sets, links counted one by one."""
    level, pieces = encoders()
    table, out, links = byte_of(), {}, {}
    for doc, text in rows:
        a = level.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        bytes_a = [bytes(table[c] for c in level.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [pieces.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            a = b = bytes_a = bytes_b = []
        ends = [[sum(map(len, x[:k + 1])) for k in range(len(x))] for x in (bytes_a, bytes_b)]
        both, groups, i, j = sorted(set(ends[0]) & set(ends[1])), [], 0, 0
        links[doc] = []
        for end in both:
            k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links[doc].append((a[k - 1], b[m - 1]))
            i, j = k, m
        out[doc] = [len(a), len(b), len(both), len(both), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""]
    count = Counter(x for own in links.values() for x in own)
    top = {}
    for (_, b), n in count.items():
        top[b] = max(n, top.get(b, 0))
    return {doc: (*x[:4], sum(count[p] == top[p[1]] for p in links[doc]), sum(count[p] for p in links[doc]), x[4])
            for doc, x in out.items()}


@pytest.mark.parametrize("held", [300_000, 5, 0])
def test_alignment_equals_its_definition(spark, tiny, held):
    pick = random.Random(2)
    rows = [None, "", " ", "a", "  two  spaces \n\n", "an <|endoftext|> and </s> <s>", "a▁b", "\x00\x01 tab\tend ",
            "héllo wörld, 你好 🙂🙂", "x" * 3000, " " * 500 + "end", "same words again " * 200]
    rows += [r.text[:600] for r in spark.read.parquet(f"{tiny}/documents.parquet").where("text is not null").limit(40).collect()]
    rows += ["".join(pick.choice("ab ,.é1\n") for _ in range(pick.randrange(80))) for _ in range(40)] + rows[-2:]
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = token_alignment(docs, held=held).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found} == expected(rows)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "some text", "x", "y"), (None, "some text", "x", "y")], SCHEMA)
    assert token_alignment(docs.limit(0)).count() == 0
    once, twice = (token_alignment(d).collect() for d in (docs, docs.union(docs)))
    assert len(twice) == 4 and {r.count_sum for r in twice} == {2 * r.count_sum for r in once}


def test_stretches_cover_both_lists():
    pick = random.Random(5)
    for _ in range(300):
        n = pick.randrange(1, 90)
        a, b = ([*sorted(pick.sample(range(1, n), int(pick.random() ** 0.3 * (n - 1)))), n] for _ in "ab")
        i = j = 0
        for i1, i2, j1, j2 in aligned(a, b):
            assert (i1, j1) == (i, j) and a[i2 - 1] == b[j2 - 1]
            assert a[i1:i2] == b[j1:j2] if a[i1] == b[j1] else len(set(a[i1:i2]) & set(b[j1:j2])) == 1
            i, j = i2, j2
        assert (i, j) == (len(a), len(b))
