"""Connected components, followed in one task or in steps over the whole cluster."""

import random

import pytest

from tripyard.llm import components as graph


def _expected(edges):
    root = {x: x for edge in edges for x in edge if None not in edge and len(set(edge)) == 2}
    for _ in root:
        for a, b in edges:
            if a in root and b in root:
                root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("few", [0, graph.FEW_EDGES])
def test_every_node_finds_its_smallest(spark, monkeypatch, few):
    monkeypatch.setattr(graph, "FEW_EDGES", few)
    draw = random.Random(5)
    edges = [(draw.randrange(90) - 30, draw.randrange(90) - 30) for _ in range(55)] + [(7, 7), (5, None)]
    edges += [(n + 1, n) for n in range(200, 230)]
    found = graph.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == _expected([e for e in edges if None not in e and e[0] != e[1]])


def test_few_edges_need_no_steps(spark, monkeypatch):
    monkeypatch.delattr(graph, "_relink")
    words = spark.createDataFrame([("é", "z"), ("z", "a"), ("c", "b")], "a string, b string")
    assert {tuple(r) for r in graph.components(words).collect()} == {("é", "a"), ("z", "a"), ("a", "a"), ("c", "b"), ("b", "b")}
    assert graph.components(words.limit(0)).count() == 0
