import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from bookingflow.llm.packing import best_fit, pack, pack_documents, token_ids

SCHEMA = "doc_id long, text string, length string, piece string"


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def test_pieces_rebuild_every_document_and_sequences_have_no_gaps(spark):
    texts = [None, "", "a", "it's  5 words,\n\tnot 6 <|endoftext|> é漢字", "word number " * 3000, "x" * 5000, *["same"] * 5]
    texts += [f"text {i} " * (i % 400) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    rows = pack_documents(docs, with_ids=True).collect()
    pieces, places = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, {})[r.piece] = r
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, ids in enumerate(reference_ids(texts)):
        own = [pieces[doc][k] for k in range(len(pieces[doc]))]
        assert [x for r in own for x in r.ids] == ids
        assert all(r.length == 2048 for r in own[1:])
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(r.length for r in rows)
    assert len(places) <= -(-total // 2048) + 1
    assert pack_documents(docs.limit(0)).count() == 0


def test_repeated_rows_are_packed_separately(spark):
    docs = spark.createDataFrame([(1, "one text", "x", "y")] * 3, SCHEMA)
    assert len({(r.sequence_id, r.offset) for r in pack_documents(docs).collect()}) == 3


def test_local_search_beats_best_fit():
    fewer = 0
    for seed in range(200):
        lengths = np.random.default_rng(seed).integers(20, 50, 40)
        first, after = best_fit(lengths, 100), pack(lengths, 100)
        assert np.bincount(after, weights=lengths).max() <= 100
        assert len(set(after)) <= len(set(first))
        fewer += len(set(after)) < len(set(first))
    assert fewer > 0


def test_no_exchange_between_any_two_bins_is_left():
    lengths = np.random.default_rng(0).integers(300, 701, 1500)
    bins = pack(lengths, 2048)
    free = 2048 - np.bincount(bins, weights=lengths)[bins]
    gain = lengths[:, None] - lengths
    better = (gain > 0) & (gain <= free) & (free[:, None] + gain > free) & (free[:, None] > 0) & (bins[:, None] != bins)
    assert len(set(bins)) > -(-lengths.sum() // 2048) and not better.any()


def test_ids_end_with_the_mark():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert token_ids(None, path).tolist() == [0]


def test_very_long_white_space_is_encoded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    run = " " * 1_100_000
    texts = [run, f"a{run}b  c", f"a\n{run}\n1{run[:200_000]}\x1c{run[:150_000]}", f"{run[:100_000]}.", f"x{run[:99_999]}y "]
    for text, ids in zip(texts, reference_ids(texts)):
        assert token_ids(text, path).tolist() == ids
