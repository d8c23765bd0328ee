"""Near copies of embeddings against a comparison of all pairs (all vectors are made up for the tests)."""

import numpy as np
import pytest

from wickline.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def _rows():
    rng = np.random.default_rng(8)
    spread = rng.normal(size=(400, 16))
    middle = rng.normal(size=16)
    crowd = middle + 0.12 * rng.normal(size=(150, 16))
    chain = [np.cos(t) * np.eye(16)[0] + np.sin(t) * np.eye(16)[1] for t in np.arange(0, 3, 0.3)]
    pairs = spread[:100] + 0.2 * rng.normal(size=(100, 16))
    vectors = [*spread, *crowd, *chain, *pairs, *[3 * spread[0]] * 4, *[spread[1]] * 40]
    rows = [(1000 - n, [float(x) for x in v], n % 7 == 0 and 1 or 0, "x") for n, v in enumerate(vectors)]
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [inf] * 16, [nan] * 16, [1e-30] * 16, [1e-30] * 16, [3e38] * 16, [1.0] * 8]
    rows += [(2000 + n, v, 3, None) for n, v in enumerate(odd)]
    return rows + [(3000 + n, rows[0][1], None, None) for n in range(3)]


def _all_pairs(rows, cosine=0.93):
    links = {r[0]: set() for r in rows}
    good = []
    for vec_id, vector, label, _ in rows:
        if vector and label is not None and None not in vector:
            v = np.array(np.array(vector, "f4"), "f8")
            if np.isfinite(v).all() and v.any():
                good.append((vec_id, label, v / np.linalg.norm(v)))
    for n, (one, label, a) in enumerate(good):
        for other, its, b in good[:n]:
            if label == its and len(a) == len(b) and a @ b >= cosine:
                links[one].add(other)
                links[other].add(one)
    least = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            one = todo.pop()
            if one not in least:
                least[one] = start
                todo += links[one]
    return links, least


@pytest.mark.parametrize("codes, block", [(1, 4_096), (4, 50), (8, 7)])
def test_near_vectors_equal_all_pairs(spark, codes, block):
    rows = _rows()
    links, least = _all_pairs(rows)
    found = embeddings.near_vectors(
        spark.createDataFrame(rows, SCHEMA).repartition(4), codes=codes, block_vectors=block, recall=1.0
    ).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row["n_links"] <= len(links[row["vec_id"]])
        assert row["kept"] == (row["vec_id"] == row["component_id"])
    assert sum(r["n_links"] for r in found) >= 0.99 * sum(map(len, links.values()))
    assert np.mean([r["component_id"] == least[r["vec_id"]] for r in found]) >= 0.99


def test_cells_come_in_order_until_the_reach_ends():
    rng = np.random.default_rng(1)
    first, second = rng.random(9), rng.random(7)
    found = list(embeddings.nearest_cells(first, second, first.argsort(), second.argsort(), 0.8))
    sums = {(a, b): first[a] + second[b] for a in range(9) for b in range(7)}
    assert found == sorted((cell for cell in sums if sums[cell] <= 0.8), key=sums.get)


def test_tables_without_vectors(spark):
    rows = spark.createDataFrame([(5, None, 1, "x")], SCHEMA)
    assert [tuple(r) for r in embeddings.near_vectors(rows).collect()] == [(5, 0, 5, True)]
    assert embeddings.near_vectors(rows.limit(0)).collect() == []
