"""Friend graph algorithms against brute-force Python on a small built graph.

Member ids and friend lists are made up for the test; they include a self-loop,
'None', '', a repeated member row, a dangling id and an isolated member.
"""

import itertools

import numpy as np
import pytest

from venuelens.plans import friends

MEMBERS = [
    ("a", "b, c, b"), ("b", "a, c"), ("c", "a, d"), ("d", "c, e, a"), ("e", None),
    ("f", "g"), ("g", "f, zz"), ("h", "None"), ("i", ""), ("a", "b, c, b"), ("j", "j"),
]


@pytest.fixture(scope="module")
def graph(spark):
    members = spark.createDataFrame(MEMBERS, "user_id string, friends string")
    edges = friends.directed_edges(members)
    return members, edges


def brute_edges():
    edges = set()
    for src, lst in MEMBERS:
        for dst in (lst.split(",") if lst is not None else []):
            dst = dst.strip(" ")
            if dst not in ("None", "") and dst != src:
                edges.add((src, dst))
    return edges


def vertices():
    ids = {m for m, _ in MEMBERS}
    for a, b in brute_edges():
        ids |= {a, b}
    return sorted(ids)


def test_edges_and_degrees(graph):
    _, edges = graph
    assert {tuple(r) for r in edges.collect()} == brute_edges()
    got = {r.user_id: (r.out_degree, r.in_degree, r.mutual)
           for r in friends.friend_degrees(edges).collect()}
    e = brute_edges()
    ends = {x for pair in e for x in pair}
    want = {v: (sum(1 for a, _ in e if a == v), sum(1 for _, b in e if b == v),
                sum(1 for a, b in e if a == v and (b, a) in e)) for v in ends}
    assert got == want


def test_components_match_union_find(graph):
    members, edges = graph
    got = {r.user_id: (r.component, r.component_size) for r in friends.connected_components(
        friends.graph_vertices(members, edges), edges).collect()}
    parent = {v: v for v in vertices()}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in brute_edges():
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices():
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    assert got == want


def test_pagerank_matches_power_iteration(graph):
    members, edges = graph
    got = {r.user_id: r["rank"] for r in friends.pagerank(
        friends.graph_vertices(members, edges), edges).collect()}
    vs = vertices()
    idx = {v: i for i, v in enumerate(vs)}
    n, d = len(vs), 0.85
    out = {v: [b for a, b in brute_edges() if a == v] for v in vs}
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[v]] for v in vs if not out[v])
        new += d * dangling / n
        for v in vs:
            for w in out[v]:
                new[idx[w]] += d * r[idx[v]] / len(out[v])
        r = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in vs:
        assert abs(got[v] - r[idx[v]]) <= 1e-4 * r[idx[v]]


def test_triangles_match_brute_force(graph):
    _, edges = graph
    got = {r.user_id: r.triangles for r in friends.triangle_counts(edges).collect()}
    und = {tuple(sorted(p)) for p in brute_edges()}
    verts = {x for p in und for x in p}
    want = {v: 0 for v in verts}
    for x, y, z in itertools.combinations(sorted(verts), 3):
        if {(x, y), (x, z), (y, z)} <= und:
            for v in (x, y, z):
                want[v] += 1
    assert got == want


def test_label_propagation_keeps_components_apart(graph):
    members, edges = graph
    got = {r.user_id: r.community for r in friends.label_propagation(
        friends.graph_vertices(members, edges), edges).collect()}
    assert set(got) == set(vertices())
    assert got["h"] == "h" and got["i"] == "i" and got["j"] == "j"
    assert got["f"] == got["g"] == got["zz"]
    assert got["a"] in {"a", "b", "c", "d", "e"}


def communities(spark, pairs):
    edges = spark.createDataFrame(pairs, "src string, dst string")
    ends = spark.createDataFrame([(v,) for v in {v for p in pairs for v in p}], "id string")
    found = {}
    for r in friends.label_propagation(ends, edges).collect():
        found.setdefault(r.community, set()).add(r.user_id)
    return sorted(map(sorted, found.values()))


def test_communities_of_pairs_stars_and_cliques(spark):
    assert communities(spark, [("a", "b"), ("b", "a")]) == [["a", "b"]]
    for centre in ("a", "m", "z"):
        leaves = [f"{centre}{i}" for i in range(6)] + ["b", "y"]
        assert communities(spark, [(centre, leaf) for leaf in leaves]) == [sorted([centre, *leaves])]
    left, right = "abcde", "vwxyz"
    cliques = [p for side in (left, right) for p in itertools.combinations(side, 2)]
    assert communities(spark, cliques + [("e", "v")]) == [list(left), list(right)]


def test_unfinished_results_are_errors(spark):
    path = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(60)], "src string, dst string")
    ends = path.select("src").union(path.select("dst")).distinct().withColumnRenamed("src", "id")
    for job in (friends.connected_components, friends.pagerank, friends.label_propagation):
        with pytest.raises(RuntimeError):
            job(ends, path, max_rounds=1)


def moved_edge_types(spark, monkeypatch, run):
    """Column types of the edge tables that ``run`` keeps for a small made-up graph."""
    kept, keep = [], friends._checkpoint
    monkeypatch.setattr(friends, "_checkpoint", lambda df: kept.append(df) or keep(df))
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")], "src string, dst string")
    run(spark.createDataFrame([(x,) for x in "abcde"], "id string"), edges).collect()
    return {kind for df in kept if "id" not in df.columns for _, kind in df.dtypes}


def test_pagerank_moves_numbers_not_ids(spark, monkeypatch):
    assert "string" not in moved_edge_types(spark, monkeypatch, friends.pagerank)


def test_lists_of_a_hub_are_split(spark):
    links = spark.createDataFrame([(1, v) for v in range(100)] + [(2, 5)], "u long, v long")
    rows = friends.neighbour_lists(links, longest=10).collect()
    assert sorted(v for r in rows if r.u == 1 for v in r.near) == list(range(100))
    assert {(r.u, r.degree) for r in rows} == {(1, 100), (2, 1)}
    assert max(len(r.near) for r in rows) < 30


def test_communities_move_numbers_not_ids(spark, monkeypatch):
    assert "string" not in moved_edge_types(spark, monkeypatch, friends.label_propagation)
