import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra import numpy as arrays

from venuelens.llm.centroids import PivotSimplex, cluster_vectors, nearest, whole_vectors

TABLE = "id long, v array<float>, vector string, place int, cluster string, distance int"


def brute_force(rows, clusters, rounds, seed):
    """Plain k-means in whole numbers over (id, vector) rows."""
    ids, vectors = [r[0] for r in rows], np.array([r[1] for r in rows], object)
    order = sorted(range(len(rows)), key=lambda i: (
        ids[i] is None, hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), list(vectors[i])))
    centroids = [list(vectors[i]) for i in order[:clusters]]

    def assign():
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for v in vectors]
        return [min(range(len(centroids)), key=lambda k: (d[k], k)) for d in apart], [min(d) for d in apart]
    for _ in range(rounds):
        found, _ = assign()
        for k in set(found):
            held = vectors[[i for i, f in enumerate(found) if f == k]]
            centroids[k] = [int(t) // len(held) for t in held.sum(axis=0)]
    found, distance = assign()
    return sorted(((i, f, d, sum(x for g, x in zip(found, distance) if g == f), sum(distance),
                    hashlib.sha256(",".join(map(str, centroids[f])).encode()).hexdigest())
                   for i, f, d in zip(ids, found, distance)), key=repr)


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 5).flatmap(lambda d: st.tuples(*[
    arrays.arrays(np.int64, (n, d), elements=st.sampled_from([0, 1, 2, 3, -7, 1000, 1001, -90_000, 1 << 20]))
    for n in (6, 12, 5)])))
def test_bounds_never_rule_out_the_nearest(parts):
    pivots, vectors, centroids = parts
    simplex = PivotSimplex(pivots)
    possible = simplex.possible(simplex.places(vectors), simplex.places(centroids))
    exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    found, distance = nearest(vectors, centroids, possible)
    assert found.tolist() == exact.argmin(axis=1).tolist() and distance.tolist() == exact.min(axis=1).tolist()
    assert nearest(vectors, centroids, possible, measured=False)[0].tolist() == found.tolist()


def test_bounds_rule_out_most_centroids_of_separate_clusters():
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 100, (8, 64))
    vectors = (centres[rng.integers(0, 8, 4000)] + rng.normal(0, 10, (4000, 64))).astype(np.int64)
    simplex = PivotSimplex(centres.astype(np.int64))
    moved = (centres + rng.normal(0, 5, (8, 64))).astype(np.int64)
    assert simplex.possible(simplex.places(vectors), simplex.places(moved)).sum() < 1.01 * len(vectors)


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(i % 5, 0.7, 6) * 0.3).tolist()) for i in range(240)]
    rows += [(1000 + i, [0.25] * 6) for i in range(80)] + [(7, rows[7][1]), (None, [0.5] * 6)]
    odd = [(900, None), (901, []), (902, [0.1] * 5), (903, [0.1] * 5 + [None]),
           (904, [float("nan")] * 6), (905, [0.1] * 5 + [float("-inf")])]
    table = spark.createDataFrame([(i, v, *[None] * 4) for i, v in rows + odd], TABLE).repartition(5)
    got = cluster_vectors(whole_vectors(table, "id", "v", 6, 1024), clusters=8, rounds=4, seed=3).collect()
    whole = [(i, np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int).tolist()) for i, v in rows]
    assert sorted(map(tuple, got), key=repr) == brute_force(whole, 8, 4, 3)
    got = cluster_vectors(whole_vectors(table, "id", "v", 6, 1024), clusters=3, rounds=0, seed=3).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(whole, 3, 0, 3)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.0], *[None] * 4), (2, [0.0, 0.5], *[None] * 4)], TABLE)
    got = cluster_vectors(whole_vectors(table, "id", "v", 2, 4), clusters=8, rounds=2).collect()
    assert {(r.distance, r.inertia) for r in got} == {(0, 0)} and len({r.cluster for r in got}) == 2
    assert cluster_vectors(whole_vectors(table, "id", "v", 64, 4)).collect() == []
