"""Jobs on the item graph against plain versions on small graphs."""

import random
from collections import defaultdict

import numpy as np
import pytest

from conftest import data_root
from kgframe.operators import graph
from kgframe.plans import graph as jobs
from kgframe.sources.inputs import Inputs


def random_graph(seed: int, n: int = 60, m: int = 110) -> tuple[list, set]:
    rng = random.Random(seed)
    hub = lambda: min(rng.randrange(n), rng.randrange(n), rng.randrange(n))
    return list(range(n + 5)), {(a, b) for a, b in ((rng.randrange(n), hub()) for _ in range(m)) if a != b}


def exact_ranks(nodes, edges, d: float = 0.85) -> dict:
    at = {v: i for i, v in enumerate(nodes)}
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    step = np.full((len(nodes), len(nodes)), 1 / len(nodes))
    for a in out:
        step[:, at[a]] = 0
        step[[at[b] for b in out[a]], at[a]] = 1 / len(out[a])
    ranks = np.linalg.solve(np.eye(len(nodes)) - d * step, np.full(len(nodes), (1 - d) / len(nodes)))
    return {v: ranks[i] for v, i in at.items()}


def check_ranks(found, nodes, edges):
    exact = exact_ranks(nodes, edges)
    assert {r.qid for r in found} == set(nodes) and len(found) == len(nodes)
    assert sum(r["rank"] for r in found) == pytest.approx(1)
    for r in found:
        assert r["rank"] == pytest.approx(exact[r.qid], rel=1e-3)
        assert r.links_in == sum(b == r.qid for _, b in edges)


def steps_to(target, edges) -> dict:
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b), near[b].add(a)
    steps, level = {target: 0}, [target]
    while level:
        level = sorted({b for a in level for b in near[a]} - set(steps))
        steps.update((b, min(steps[a] for a in near[b] if a in steps) + 1) for b in list(level))
    return {v: (s, min((a for a in near[v] if steps[a] == s - 1), default=None)) for v, s in steps.items()}


def groups_of(edges) -> dict:
    reach, more = None, {v: {b for a, b in edges if a == v} for edge in edges for v in edge}
    while more != reach:
        reach = more
        more = {a: found.union(*(reach[b] for b in found)) for a, found in reach.items()}
    groups = {a: {b for b in reach[a] if a in reach[b]} for a in reach if a in reach[a]}
    return {a: (min(g), len(g)) for a, g in groups.items()}


def frames(spark, nodes, edges, names=("source", "target")):
    return (spark.createDataFrame([(v,) for v in nodes], "qid long"),
            spark.createDataFrame(sorted(edges), f"{names[0]} long, {names[1]} long").repartition(3))


def test_ranks_of_a_long_cycle_with_a_hub(spark):
    nodes, edges = random_graph(1)
    edges |= {(i, (i + 1) % 7) for i in range(7)}
    check_ranks(graph.item_rank(*frames(spark, nodes, edges)).collect(), nodes, edges)


def test_connections(spark):
    nodes, edges = random_graph(2, m=50)
    edges |= {(i, i + 1) for i in range(40, 59)}
    for target in (None, 59, 64, 999):
        found = {r.qid: (r.steps, r.next_qid) for r in graph.item_connections(*frames(spark, nodes, edges), target).collect()}
        start = target if target is not None else min(nodes, key=lambda v: (-sum(b == v for _, b in edges), v))
        assert found == (steps_to(start, edges) if start in nodes else {})


@pytest.mark.parametrize("m", [0, 40, 70, 100])
def test_cycles(spark, m):
    edges = random_graph(m, m=m)[1] | ({(3, 3), (64, 64), (70, 71), (71, 70), (71, 72), (72, 73), (73, 72), (5, 70)} if m else set())
    found = {r.qid: (r.cycle, r.classes) for r in graph.cycles(frames(spark, [], edges, ("src", "dst"))[1]).collect()}
    assert found == groups_of(edges)


def test_jobs_on_the_dump(spark):
    folder = f"{data_root()}/sf0.001"
    nodes, links = graph.item_graph(Inputs(spark, folder).entities())
    nodes, edges = [r.qid for r in nodes.collect()], {tuple(r) for r in links.collect()}
    assert len(edges) > 100
    check_ranks(jobs.item_rank(spark, folder).collect(), nodes, edges)
    target = min(nodes, key=lambda v, n=edges: (-sum(b == v for _, b in n), v))
    assert {r.qid: (r.steps, r.next_qid) for r in jobs.item_connections(spark, folder).collect()} == steps_to(target, edges)
    assert jobs.class_cycles(spark, folder).columns == ["qid", "cycle", "classes"]


def test_ranks_are_settled_whatever_the_growth_of_a_step(spark, monkeypatch):
    """Two items that only link to each other settle as slowly as the damping allows."""
    monkeypatch.setattr(graph, "RANK_STEPS", 1)
    monkeypatch.setattr(graph, "SETTLED", 0.05)
    nodes, edges = list(range(6)), {(0, 1), (1, 0)}
    found = graph.item_rank(spark.createDataFrame([(n,) for n in nodes], "qid long"), spark.createDataFrame(sorted(edges), "source long, target long")).collect()
    exact = exact_ranks(nodes, edges)
    assert {r.qid: r["rank"] for r in found} == pytest.approx(exact, rel=0.05)
