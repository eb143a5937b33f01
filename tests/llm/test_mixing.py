import numpy as np
import pytest

from bookingflow.llm import mixing
from bookingflow.llm.mixing import fill, mix_documents, plan_mix, source_mix, split_counts, target_sizes

SCHEMA = "doc_id long, source string, text string, size string, draws string"


def test_targets_share_all_words_and_stop_at_three_passes():
    assert target_sizes([100, 100, 100], [1, 1, 1]) == [100, 100, 100]
    assert target_sizes([10, 100, 190], [3, 1, 2]) == pytest.approx([30, 90, 180])
    assert target_sizes([0, 5], [1, 2]) == [0, 5]
    assert target_sizes([], []) == [] and target_sizes([0], [1]) == [0]


def test_shard_quotas_add_up():
    counts = np.array([100, 7, 0, 33])
    split = split_counts(counts, 5, np.random.default_rng(3))
    assert split.shape == (5, 4) and (split.sum(axis=0) == counts).all()
    assert split.sum(axis=1).max() - split.sum(axis=1).min() <= 2


def test_documents_that_fit_fill_a_block():
    rng = np.random.default_rng(8)
    for _ in range(300):
        sizes = (rng.pareto(1, 200) * 20).astype(int).tolist()
        left = wanted = int(rng.integers(1, sum(sizes)))
        taken, left_out = set(), []
        for i, size in enumerate(sizes):
            if size <= left:
                taken.add(i)
                left -= size
            else:
                left_out.append((size, i))
        if left_out and min(left_out)[0] < 2 * left:
            taken.add(min(left_out)[1])
        ranges = fill([(i, size, size, size) for i, size in enumerate(sizes)], wanted)
        assert taken == {i for i, size in enumerate(sizes) if any(a <= i <= b and size <= most for a, b, most in ranges)}
        assert len(ranges) <= np.log2(wanted) + 3


def test_a_long_document_does_not_keep_shorter_ones_out(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS", 64)  # one block a source
    rows = [(i, f"s{i % 40:02}", "w " * (1000 if i < 40 else 10), "x", "y") for i in range(40 * 300)]
    for source, own in by_source(plan_mix(spark.createDataFrame(rows, SCHEMA), weights=(1, 2))).items():
        assert abs(sum(r["size"] * len(r.draws) for r in own) - own[0].target) <= 10, source


def by_source(planned):
    out = {}
    for r in planned.select("row.source", "size", "target", "draws").collect():
        out.setdefault(r.source, []).append(r)
    return out


def rows_of(df):
    return sorted(map(tuple, df.select("row.doc_id", "size", "target", "draws").collect()))


def test_each_source_comes_near_its_target_and_reruns_agree(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [None, "b", "c", "dé"][i % 4], "w " * int(rng.integers(0, 60)), "x", "y") for i in range(4000)]
    rows += [(9000 + i, "hot", "w " * 20, "x", "y") for i in range(3000)] + [(9999, "b", None, "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    planned = plan_mix(docs)
    out = planned.select("row.source", "size", "source_size", "target", "draws").collect()
    for source in (None, "b", "c", "dé", "hot"):
        own = [r for r in out if r.source == source]
        taken = sum(r["size"] * len(r.draws) for r in own)
        assert abs(taken - own[0].target) <= max(30, 0.001 * own[0].target)
        assert max(len(r.draws) for r in own) <= 3 and sum(r["size"] for r in own) == own[0].source_size
    assert rows_of(planned) == rows_of(plan_mix(docs.repartition(7)))
    mixed = mix_documents(docs)
    assert mixed.count() == sum(len(r.draws) for r in out)
    assert mixed.select("row.*").schema == docs.schema


def test_empty_tables_and_tables_without_words(spark):
    docs = spark.createDataFrame([(1, None, None, "x", "y"), (1, None, None, "x", "y"), (2, "a", " ", "x", "y")], SCHEMA)
    assert mix_documents(docs.limit(0)).count() == 0
    assert {r.target for r in plan_mix(docs).collect()} == {0}


def test_corpus_folder(spark, tiny):
    rows = source_mix(spark, tiny).collect()
    assert sum(r["size"] for r in rows) == pytest.approx(sum({r.source: r.target for r in rows}.values()))
    assert all(r.taken == len(r.shards) * r["size"] <= 3 * r["size"] for r in rows)


def test_every_shard_is_a_fair_sample_of_the_mix(spark):
    rows = [(i, "abc"[min(i % 7, 2)], "w " * 10, "x", "y") for i in range(21_000)]
    drawn = mix_documents(spark.createDataFrame(rows, SCHEMA), shards=4).groupBy("shard", "row.source").count().collect()
    by_shard = {}
    for r in drawn:
        by_shard.setdefault(r["shard"], {})[r.source] = r["count"]
    total = {s: sum(own[s] for own in by_shard.values()) for s in "abc"}
    assert len(by_shard) == 4
    for own in by_shard.values():
        assert all(abs(own[s] - total[s] / 4) <= 0.1 * total[s] / 4 for s in "abc"), by_shard
