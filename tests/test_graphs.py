"""PageRank and components against brute-force versions on small made-up results."""

from __future__ import annotations

import numpy as np

from pitwall.plans.graphs import driver_pagerank, teammate_components

# race, driver, team, position (made-up rows for the test)
ROWS = [
    (1, 10, 1, 1), (1, 11, 1, 2), (1, 12, 2, 3), (1, 13, 2, None),
    (2, 11, 1, 1), (2, 12, 2, 2), (2, 14, 3, 3), (2, 10, 1, 4),
    (3, 15, 4, 1), (3, 16, 4, 2), (3, 10, 5, 3),
    (4, 17, 6, 1),
]


def _results(spark):
    return spark.createDataFrame(
        [(i, r, d, t, p) for i, (r, d, t, p) in enumerate(ROWS)],
        "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, position INT")


def _pagerank_numpy():
    best = {}
    for r, d, _, p in ROWS:
        if p is not None:
            best[(r, d)] = min(p, best.get((r, d), p))
    nodes = sorted({d for (_, d) in best})
    ix = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (r, u), pu in best.items():
        for (r2, v), pv in best.items():
            if r == r2 and pv < pu:
                w[ix[u], ix[v]] += 1
    out = w.sum(1)
    score = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, 0.15 / n) + 0.85 * score[out == 0].sum() / n
        has = out > 0
        new += 0.85 * (w[has] / out[has][:, None]).T @ score[has]
        score = new
    return {d: score[ix[d]] for d in nodes}


def test_pagerank_matches_power_iteration(spark):
    got = {r.driver_id: r.score for r in driver_pagerank(spark, _results(spark)).collect()}
    want = _pagerank_numpy()
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for d in want:
        assert abs(got[d] - want[d]) < 1e-9


def test_components_match_breadth_first_search(spark):
    got = {r.driver_id: (r.component, r.size) for r in teammate_components(spark, _results(spark)).collect()}
    links = {}
    for r, d, t, _ in ROWS:
        links.setdefault((r, t), set()).add(d)
    adj = {d: set() for _, d, _, _ in ROWS}
    for members in links.values():
        for a in members:
            adj[a] |= members - {a}
    want = {}
    for start in adj:
        seen, todo = {start}, [start]
        while todo:
            for nxt in adj[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        want[start] = (min(seen), len(seen))
    assert got == want
