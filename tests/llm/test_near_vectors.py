import numpy as np
import pytest

from bookingflow.llm import near_vectors
from bookingflow.llm.near_vectors import fewest_collisions, linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def expected(rows):
    unit, root = {}, {r[0]: r[0] for r in rows}
    for vec, values, label, _ in rows:
        if label is not None and values and None not in values and np.isfinite(values).all() and np.any(values):
            v = np.asarray(np.float32(values), float)
            unit[vec] = (label, v / np.linalg.norm(v))
    links = dict.fromkeys(root, 0)
    for a, (la, va) in unit.items():
        for b, (lb, vb) in unit.items():
            if a < b and la == lb and len(va) == len(vb) and va @ vb >= 0.93:
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {vec: (links[vec], root[vec]) for vec in root}


@pytest.mark.parametrize("block", [40, 2000])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng, rows = np.random.default_rng(8), []
    for _ in range(30):
        centre, spread = rng.standard_normal(32), rng.choice([0.1, 0.25, 0.4])
        rows += [(centre + spread * rng.standard_normal(32)).tolist() for _ in range(8)]
    rows += [rows[0]] * 5 + [(2 * np.array(rows[0])).tolist(), None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32,
                             [float("inf")] * 32, [1.0, 2.0], [1.0, 2.0]]
    rows = [(i, v, None if i % 50 == 49 else i // 80, "x") for i, v in enumerate(rows)]
    found = linked_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_count_follows_from_the_miss_chance():
    assert fewest_collisions(miss=1e-9) < fewest_collisions(miss=1e-3) < 32
