import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bookingflow.llm.packing import _encoding
from bookingflow.session import fresh_path


def rebuilt(sequences, folder):
    """Texts put together again from packed sequences, with how often each occurs."""
    parts = defaultdict(list)
    for row in sequences.collect():
        assert len(row.ids) == sum(p.length for p in row.pieces) <= 2048
        at = 0
        for p in row.pieces:
            parts[p.doc_id, p.start].append(tuple(row.ids[at:at + p.length]))
            at += p.length
    encoding, out = _encoding(f"{folder}/byte_bpe_50k.tiktoken"), Counter()
    for (doc, start), copies in sorted(parts.items(), key=lambda x: str(x[0])):
        if start == 0:
            ids, end = list(copies[0]), len(copies[0])
            while (doc, end) in parts:
                ids += parts[doc, end][0]
                end = len(ids)
            out[doc, encoding.decode(ids[:-1])] += len(copies)
    return out


def test_sequences_hold_the_texts_of_the_mix(spark, tiny, monkeypatch):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    columns, before = docs.schema.simpleString(), docs.count()
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.saved(stage(spark, docs, tiny), "stage")
        assert docs.schema.simpleString() == columns, name
        if name == "quality rules":
            assert 0 < docs.count() < before
    want = Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert rebuilt(corpus_pipeline.pack(spark, docs, tiny), os.environ["TOKENIZER_DIR"]) == want
    assert np.mean([len(r.ids) for r in corpus_pipeline.run(spark, tiny).collect()]) > 1000


@pytest.mark.parametrize("rows", ["none", "odd"])
def test_empty_tables_missing_ids_and_extra_columns(spark, tiny, rows):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    docs = docs.limit(0) if rows == "none" else docs.limit(60).withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id")))
    folder = fresh_path(spark, "corpus")
    docs.withColumns({c: F.lit("x") for c in ("node", "shard", "hash", "size", "label")}).write.parquet(f"{folder}/documents.parquet")
    assert (corpus_pipeline.run(spark, folder).count() > 0) == (rows == "odd")
