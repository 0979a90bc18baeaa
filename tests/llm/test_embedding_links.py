"""Links between embeddings, compared with the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from vantage.llm.embedding_links import embedding_components
from vantage.llm.small_world import SmallWorld

COSINE = 0.93


def grouped_vectors(seed, n_groups=40, rows=900, dims=16):
    """Made-up vectors around common centres, from exact copies to loose groups in which some pairs are just apart."""
    rng = np.random.default_rng(seed)
    centres, spread = rng.normal(size=(n_groups, dims)), rng.choice([0.0, 0.05, 0.2, 0.35], size=n_groups)
    group = np.minimum(rng.geometric(0.1, size=rows), n_groups) - 1
    return (centres[group] + rng.normal(size=(rows, dims)) * spread[group, None]) * rng.uniform(0.1, 9, size=(rows, 1))


def brute_force(rows):
    """``{vec_id: (n_links, component_id)}`` from all pairs."""
    links = {i: set() for i, _, _ in rows}
    for i, v, label in rows:
        for j, w, other in rows:
            if i < j and label is not None and label == other:
                a, b = np.array(v), np.array(w)
                if a @ b >= COSINE * np.linalg.norm(a) * np.linalg.norm(b):
                    links[i].add(j)
                    links[j].add(i)
    found = {}
    for start in sorted(links):
        stack = [start] if start not in found else []
        while stack:
            node = stack.pop()
            if node not in found:
                found[node] = (len(links[node]), start)
                stack.extend(links[node])
    return found


@pytest.mark.parametrize("shard_rows", [20_000, 100])
def test_equals_all_pairs(spark, shard_rows):
    vectors = grouped_vectors(seed=4).tolist()
    labels = [None if i % 50 == 0 else i % 3 for i in range(len(vectors))]
    rows = [(int(i), v, label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_components(table, COSINE, shard_rows).collect()}
    assert found == brute_force(rows)


def test_odd_vectors_link_with_nothing(spark):
    nan = float("nan")
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [float("inf"), 1.0], [1.0], [-1.0, 0.0]]
    rows = [(i, v, 1) for i, v in enumerate(odd)] + [(20, [1.0, 0.0], 1), (21, [2.0, 0.1], 1), (21, [2.0, 0.1], 1), (22, [1.0, 0.0], None)]
    table = spark.createDataFrame([*rows, (None, [1.0, 0.0], 1)], "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_components(table).collect()}
    assert found == {i: (0, i) for i in range(8)} | {20: (1, 20), 21: (1, 20), 22: (0, 22), None: (0, None)}
    assert embedding_components(table.limit(0)).count() == 0


def test_copies_need_one_node_and_a_stored_graph_is_the_same():
    vectors = grouped_vectors(seed=6, rows=3000)
    vectors = np.vstack([vectors, np.tile(vectors[:1], (3000, 1))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld(vectors, COSINE)
    assert len(graph.rows) < 2500 and graph.recall(seed=9) > 0.98
    again = SmallWorld.from_bytes(graph.to_bytes())
    for (a, b), (c, d) in zip(graph.near_nodes(vectors[:500]), again.near_nodes(vectors[:500]), strict=True):
        assert np.array_equal(a, c) and np.array_equal(b, d)
