import numpy as np

from bookingflow.llm.sharding import assign_shards, place_vectors, write_shards

SCHEMA = "doc_id long, text string, shard string, size string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def test_shards_are_even_in_every_measure_and_keep_copies_together(spark):
    texts = [f"text {i} " + "word " * (i % 37) for i in range(3000)] + ["a copied text"] * 40 + [None, "", "long " * 9000]
    rows = assign_shards(frame(spark, texts), 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for measure, most in ((lambda r: r["size"], 1.005), (lambda r: r.tokens, 1.02), (lambda r: 1, 1.25)):
        totals = [sum(measure(r) for r in rows if r.shard == s) for s in range(4)]
        assert max(totals) < most * min(totals)
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    homes = {}
    for r in rows:
        homes.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert all(len(x) == 1 for x in homes.values())


def test_a_text_that_fills_more_than_a_shard_is_split(spark):
    rows = assign_shards(frame(spark, ["the same text"] * 900 + [f"other {i}" for i in range(1100)]), 8).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(8)]
    assert max(sizes) < 1.05 * min(sizes)


def test_many_empty_texts_stay_together_and_reruns_agree(spark):
    docs = frame(spark, [""] * 400 + [f"text {i} " + "word " * (i % 50) for i in range(600)])
    first, again = ({r.doc_id: (r.shard, r.slot) for r in assign_shards(d, 8).collect()} for d in (docs, docs.repartition(5, "text")))
    assert first == again and len({first[i][0] for i in range(400)}) == 1


def test_small_cases_come_near_the_best_placement():
    rng = np.random.default_rng(4)
    for _ in range(20):
        vectors = rng.integers(1, 40, (9, 3)).astype(float)
        scaled = vectors / vectors.sum(axis=0)
        def error(shard):
            return sum(((scaled[np.array(shard) == k].sum(axis=0) - 0.5) ** 2).sum() for k in range(2))
        every = [error([(n >> i) & 1 for i in range(9)]) for n in range(2**8)]
        assert error(place_vectors(vectors, 2)) <= sorted(every)[len(every) // 5]


def test_empty_table_and_repeated_rows(spark):
    docs = frame(spark, ["a", "b"])
    assert assign_shards(docs.limit(0)).count() == 0
    assert assign_shards(docs.union(docs), 2).count() == 4


def test_vectors_go_where_they_fit_best():
    vectors = np.array([[8, 1], [1, 8], [8, 1], [1, 8]], dtype=float)
    shard = place_vectors(vectors, 2)
    assert shard[0] != shard[2] and shard[1] != shard[3]


def test_written_shards_hold_every_document(spark, tmp_path):
    docs = frame(spark, [f"text {i}" for i in range(50)]).drop("shard")
    write_shards(docs, str(tmp_path / "out"), 4)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 50 and back.select("shard").distinct().count() == 4
