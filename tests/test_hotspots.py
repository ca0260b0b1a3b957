"""DBSCAN hotspots against a brute-force implementation, labels included."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from wardwatch.operators import components
from wardwatch.operators import hotspots as H


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def brute_force(points, eps, min_samples):
    """Points are (id, lat, lon, time) in processing order; the result maps id to cluster."""
    n = len(points)
    nbrs = [[j for j in range(n) if _haversine(points[i][1:3], points[j][1:3]) <= eps] for i in range(n)]
    core = [len(nb) >= min_samples for nb in nbrs]
    order = sorted(range(n), key=lambda i: (points[i][3], points[i][0]))
    label = [-1] * n
    next_id = 0
    for i in order:
        if not core[i] or label[i] != -1:
            continue
        stack, label[i] = [i], next_id
        while stack:
            k = stack.pop()
            for j in nbrs[k]:
                if core[j] and label[j] == -1:
                    label[j] = next_id
                    stack.append(j)
        next_id += 1
    for i in range(n):
        if not core[i]:
            cl = [label[j] for j in nbrs[i] if core[j]]
            label[i] = min(cl) if cl else -1
    return {points[i][0]: label[i] for i in range(n)}


def _frame(spark, points):
    return spark.createDataFrame([(p[0], p[1], p[2], p[3]) for p in points],
                                 "complaint_id long, latitude double, longitude double, created_at timestamp")


def test_identical_points_and_noise(spark):
    t = datetime(2024, 1, 1)
    pts = [(i, 12.95, 77.60, t + timedelta(minutes=i)) for i in range(8)]
    pts += [(100 + i, 12.995, 77.60, t + timedelta(minutes=i)) for i in range(7)]
    got = {r.complaint_id: r.cluster for r in H.detect_hotspots(_frame(spark, pts)).collect()}
    assert all(got[i] == 0 for i in range(8)) and all(got[100 + i] == -1 for i in range(7))


def test_matches_brute_force_on_random_points(spark):
    # Made-up positions around three centres, with some positions repeated.
    rng = random.Random(7)
    t = datetime(2024, 1, 1)
    centres = [(12.9, 77.5), (12.93, 77.55), (13.0, 77.7)]
    pts = []
    for i in range(260):
        c = centres[i % 3]
        lat = round(c[0] + rng.gauss(0, 0.006), 4)
        lon = round(c[1] + rng.gauss(0, 0.006), 4)
        pts.append((i + 1, lat, lon, t + timedelta(seconds=rng.randint(0, 10_000))))
    pts += [(1000 + i, pts[i][1], pts[i][2], t) for i in range(0, 30, 3)]
    for eps, ms in [(0.75, 8), (0.4, 5), (1.0, 20)]:
        got = {r.complaint_id: r.cluster for r in H.detect_hotspots(_frame(spark, pts), eps, ms).collect()}
        assert got == brute_force(pts, eps, ms), (eps, ms)


def test_sweep_agrees_with_single_runs(spark):
    rng = random.Random(3)
    t = datetime(2024, 1, 1)
    pts = [(i + 1, 12.9 + rng.random() * 0.05, 77.5 + rng.random() * 0.05, t + timedelta(seconds=i))
           for i in range(150)]
    df = _frame(spark, pts)
    sweep = {(r.eps_km, r.min_samples): (r.hotspot_count, r.noise_points, r.largest_cluster)
             for r in H.hotspot_sweep(df, [0.5, 1.0], [5, 20]).collect()}
    for (eps, ms), (count, noise, largest) in sweep.items():
        labels = brute_force(pts, eps, ms)
        sizes = {}
        for c in labels.values():
            if c >= 0:
                sizes[c] = sizes.get(c, 0) + 1
        assert (count, noise, largest) == (len(sizes), list(labels.values()).count(-1), max(sizes.values(), default=0))


@pytest.mark.parametrize("last_edges", [0, 100, components.LAST_EDGES])
def test_components_of_a_long_chain_and_of_separate_graphs(spark, monkeypatch, last_edges):
    monkeypatch.setattr(components, "LAST_EDGES", last_edges)
    # Numbered so that the smallest label lies at the far end of the chain.
    links = [(0, i, i + 1) for i in range(400)] + [(1, 1, 2), (1, 5, 6)]
    edges = spark.createDataFrame(links + [(g, b, a) for g, a, b in links], "graph int, src long, dst long")
    nodes = spark.createDataFrame([(0, i, 1000 - i) for i in range(401)] + [(1, i, i) for i in range(1, 8)], "graph int, node long, label long")
    got = {(r.graph, r.node): r.label for r in components.connected_components(nodes, edges, ["graph"]).collect()}
    assert all(got[0, i] == 600 for i in range(401))
    assert [got[1, i] for i in range(1, 8)] == [1, 1, 3, 4, 5, 5, 7]
