"""Graph jobs against brute-force versions: explicit pair weights with numpy
power iteration, and union-find over teammate pairs."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from pitwall import jobs
from pitwall.operators.graph import connected_components, head_to_head_pagerank
from tests.compare import assert_same_rows
from tests.conftest import duck_over
from pitwall.plans import ingestion


def brute_pagerank(rows, damping=0.85):
    nodes = sorted({d for _, d, _ in rows})
    index = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    races = defaultdict(list)
    for r, d, p in rows:
        races[r].append((d, p))
    for entries in races.values():
        for du, pu in entries:
            for dv, pv in entries:
                if du != dv and pv < pu:
                    w[index[du], index[dv]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += s[u] * w[u] / out[u]
        nxt = (1 - damping) / n + damping * (flow + s[out == 0].sum() / n)
        if np.abs(nxt - s).max() < 1e-15:
            s = nxt
            break
        s = nxt
    return dict(zip(nodes, s))


def test_pagerank_on_small_races(spark):
    rows = [(1, 10, 1), (1, 11, 2), (1, 12, 3), (2, 11, 1), (2, 10, 2), (2, 13, 3),
            (3, 12, 1), (3, 12, 2), (3, 10, 2), (4, 14, 1)]
    df = spark.createDataFrame(rows, "race_id long, driver_id long, position int")
    got = {r.driver_id: r.score for r in head_to_head_pagerank(df).collect()}
    expected = brute_pagerank(rows)
    assert set(got) == set(expected)
    for d, s in expected.items():
        assert got[d] == pytest.approx(s, rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_pagerank_job_on_odd_tables(spark, odd_dir):
    con = duck_over(odd_dir)
    rows = con.sql(f"""SELECT race_id, driver_id, position FROM ({ingestion.PROCESSED_RESULTS_SQL})
                      WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
                        AND position IS NOT NULL""").fetchall()
    expected = brute_pagerank(rows)
    got = {r.driver_id: (r.score, r.rank)
           for r in jobs.driver_dominance_pagerank(spark, odd_dir).collect()}
    assert set(got) == set(expected)
    for d, s in expected.items():
        assert got[d][0] == pytest.approx(s, rel=1e-6)
        assert got[d][1] == 1 + sum(1 for o in expected.values() if o > s * (1 + 1e-6))


def test_components_against_union_find(spark, odd_dir):
    con = duck_over(odd_dir)
    rows = con.sql(f"""SELECT driver_id, race_id, constructor_id
                      FROM ({ingestion.PROCESSED_RESULTS_SQL})
                      WHERE driver_id IS NOT NULL""").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, _, _ in rows:
        parent.setdefault(d, d)
    first = {}
    for d, r, c in rows:
        if r is None or c is None:
            continue
        if (r, c) in first:
            a, b = find(d), find(first[(r, c)])
            parent[max(a, b)] = min(a, b)
        else:
            first[(r, c)] = d
    comps = defaultdict(list)
    for d in parent:
        comps[find(d)].append(d)
    expected = [(d, min(m), len(m)) for m in comps.values() for d in m]
    assert_same_rows(jobs.teammate_components(spark, odd_dir).collect(), expected)


def test_components_isolated_and_chained(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 7)], "n long")
    links = spark.createDataFrame([(5, "a"), (3, "a"), (3, "b"), (2, "b"), (6, None)],
                                  "n long, g string")
    got = connected_components(nodes, links, "n", "g").collect()
    assert_same_rows(got, [(1, 1, 1), (2, 2, 3), (3, 2, 3), (5, 2, 3), (4, 4, 1), (6, 6, 1)])


def brute_plackett_luce(races, prior=1.0, iterations=3000):
    drivers = sorted({d for order in races for d in order})
    s = {d: 1.0 for d in drivers}
    for _ in range(iterations):
        wins = {d: 0.0 for d in drivers}
        den = {d: 0.0 for d in drivers}
        for order in races:
            for j in range(len(order) - 1):
                total = sum(s[d] for d in order[j:])
                wins[order[j]] += 1
                for d in order[j:]:
                    den[d] += 1.0 / total
        raw = {d: (wins[d] + prior) / (den[d] + prior) for d in drivers}
        mean = sum(raw.values()) / len(raw)
        s = {d: v / mean for d, v in raw.items()}
    return s


def test_plackett_luce_against_brute_force(spark):
    from pitwall.operators.graph import plackett_luce_strengths

    races = [[1, 2, 3, 4], [2, 1, 3], [1, 3, 2, 4], [4, 1, 2]]
    rows = [(2020, r, d, p + 1) for r, order in enumerate(races) for p, d in enumerate(order)]
    df = spark.createDataFrame(rows, "season int, race_id long, driver_id long, place int")
    got = {r.driver_id: r.strength
           for r in plackett_luce_strengths(df, tolerance=1e-10).collect()}
    expected = brute_plackett_luce(races)
    for d, v in expected.items():
        assert got[d] == pytest.approx(v, rel=1e-5)
