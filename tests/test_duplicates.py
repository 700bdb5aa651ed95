import math
import random

from venuelens.plans.duplicates import duplicate_businesses

PLACES = "business_id string, name string, latitude double, longitude double"


def runs(name):
    return {name.lower()[i:i + 3] for i in range(len(name) - 2)}


def km(a, b):
    p, q, r, s = (math.radians(x) for x in (*a, *b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def brute_force(rows):
    """Groups found by comparing every two places."""
    rows = [r for r in rows if r[1] and len(r[1]) >= 3 and None not in r[2:]]
    group = {r[0]: r[0] for r in rows}
    for i, a in enumerate(rows):
        for b in rows[:i]:
            x, y = runs(a[1]), runs(b[1])
            if len(x & y) / len(x | y) >= 0.6 and km(a[2:], b[2:]) <= 0.2:
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {k: low if g == high else g for k, g in group.items()}
    held = list(group.values())
    return {(k, g, held.count(g)) for k, g in group.items() if held.count(g) > 1}


def test_groups_equal_those_of_all_pairs(spark):
    """Names and positions are made up: many at one point, many of one name."""
    rng = random.Random(7)
    names = ["Blue Door Cafe", "Blue Door Café", "Blue Door", "Red Door Cafe", "Bagel Barn", "The Bagel Barn", "Café", "ab"]
    rows = []
    for i in range(400):
        name = rng.choice(names) + rng.choice(["", "", " Inc", "s", f" {i}"])
        spot = rng.choice([(0.0, 0.0), (0.001 * rng.randrange(12), 179.9995), (45.0, -179.9995),
                           (45 + 0.0009 * rng.randrange(30), 7 + 0.0013 * rng.randrange(30))])
        rows.append((f"b{rng.randrange(10**6)}-{i}", name, *spot))
    rows += [("x", None, 0.0, 0.0), ("y", "Blue Door", None, 0.0), ("z1", "BAGEL barn", 10.0, 10.0), ("z2", "Bagel Barn", 10.0, 10.0)]
    got = duplicate_businesses(spark.createDataFrame(rows, PLACES).repartition(4)).collect()
    assert {tuple(r) for r in got} == brute_force(rows) and len(got) > 100


def test_many_at_one_point_and_none_at_all(spark):
    same = spark.range(30_000).selectExpr("'b' || id AS business_id", "'Corner Shop' AS name", "1.0D AS latitude", "2.0D AS longitude")
    assert duplicate_businesses(same).where("group_id = 'b0' AND group_size = 30000").count() == 30_000
    assert duplicate_businesses(same.limit(0)).collect() == []
