"""Connected components on small graphs."""

from __future__ import annotations

from pyspark.sql import functions as F

from oddsframe.llm.components import connected_components


def test_components_of_edges_in_any_direction(spark):
    """Repeated edges, edges to the node itself and edges with a null end change nothing."""
    pairs = [(1, 2), (3, 2), (3, 2), (2, 3), (9, 7), (8, 9), (5, 5), (None, 1), (6, None),
             (None, None), (200, 100)]
    edges = spark.createDataFrame(pairs, "a long, b long")
    expected = {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 7, 100: 100, 200: 100}
    assert sorted(connected_components(edges).collect()) == sorted(expected.items())
    packed = edges.select(*[F.unhex(F.lpad(F.hex(c), 4, "0")).alias(c) for c in ("a", "b")])
    found = connected_components(packed).collect()
    assert {int.from_bytes(n): int.from_bytes(c) for n, c in found} == expected
    assert len(found) == len(expected)
    assert connected_components(edges.limit(0)).count() == 0


def test_the_query_behind_the_edges_runs_once(spark, monkeypatch):
    edges, plans = spark.createDataFrame([(i, i // 2) for i in range(1, 9)], "a long, b long"), []
    checkpoint = type(edges).checkpoint

    def planned(frame):
        plans.append(frame._jdf.queryExecution().optimizedPlan().toString())
        return checkpoint(frame)

    monkeypatch.setattr(type(edges), "checkpoint", planned)
    assert {r["component"] for r in connected_components(edges).collect()} == {0}
    assert plans[0].count("LogicalRDD") == 1
