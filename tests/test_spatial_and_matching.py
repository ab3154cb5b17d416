"""Proximity, medians, components and near-duplicate names against brute force."""

import itertools
import math
import random

import numpy as np

from strata.operators import directory as D
from strata.operators import matching as M
from strata.operators import spatial as S


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _points(seed=3, n=400):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        c = rnd.choice([(40.0, -100.0), (89.999, 10.0), (-10.0, 179.999), (0.0, 0.0), (60.0, 20.0)])
        lat = max(-90.0, min(90.0, c[0] + rnd.uniform(-0.01, 0.01)))
        pts.append((f"id{i:04d}", lat, ((c[1] + rnd.uniform(-0.02, 0.02) + 180) % 360) - 180))
    pts.append(("dup-a", 40.0, -100.0))
    pts.append(("dup-b", 40.0, -100.0))
    pts.append(("lonely", -45.0, 100.0))
    return pts


def test_pairs_within_radius_equal_brute_force(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    got = {(r.id_a, r.id_b) for r in S.pairs_within(df, 0.5).collect()}
    exp = {(min(a[0], b[0]), max(a[0], b[0])) for a, b in itertools.combinations(pts, 2)
           if haversine(a[1:], b[1:]) <= 0.5}
    assert got == exp and len(exp) > 10


def test_nearest_equals_brute_force(spark):
    pts = _points(5, 200)
    df = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    got = {r.id: (r.nearest_id, round(r.distance_km, 9)) for r in S.nearest_brewery(df).collect()}
    exp = {}
    for a in pts:
        best = min(((haversine(a[1:], b[1:]), b[0]) for b in pts if b[0] != a[0]))
        exp[a[0]] = (best[1], round(best[0], 9))
    assert got == exp
    alone = df.where("id NOT LIKE 'dup-%'")  # every other point finds its neighbour by descent as well
    found = {r.id: round(r.distance_km, 9) for r in S.nearest_by_descent(alone, df).collect()}
    assert found == {k: d for k, (_, d) in exp.items() if not k.startswith("dup-")}


def test_nearest_of_scattered_points_and_of_a_single_one(spark):
    rnd = random.Random(8)
    pts = [(f"p{k:03d}", rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for k in range(150)] + [("north", 90.0, 180.0), ("south", -90.0, -180.0)]
    df = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    got = {r.id: r.nearest_id for r in S.nearest_brewery(df).collect()}
    assert got == {a[0]: min((haversine(a[1:], b[1:]), b[0]) for b in pts if b[0] != a[0])[1] for a in pts}
    assert S.nearest_brewery(df.where("id = 'north'")).count() == 0


def test_spelling_does_not_matter_in_the_clean_directory(spark):
    columns = ["id", "name", "brewery_type", "city", "state", "state_province", "country", "postal_code", "phone", "website_url", "longitude", "latitude"]
    rest = [" 12 ", "+1 555 123 4567", "https://www.a.example/x", "11,5", "1.5"]  # made up for the test
    rows = [["a", "Caf\u00e9  Bar ", "micro", "X", "\u00c9tat", None, "Land", *rest],
            ["b", "Cafe\u0301 Bar", " MICRO ", "X", " e\u0301TAT ", "?", " lAND", *rest],
            ["c", "Caf\u00e9 Bar", "Micro", "X", None, "et", "elsewhere", *rest],
            ["d", " ", "cidery", None, "nowhere", None, "LAND ", None, "5", "a.example", "0", "0"]]
    areas = spark.createDataFrame([("\u00c9tat", "ET", "Land", 1.0, 2.0, 11.0, 12.0)],
                                  "state string, state_code string, country string, min_latitude double, max_latitude double, min_longitude double, max_longitude double")
    listings = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    got = {r.id: tuple(r)[1:] for r in D.clean_directory(listings, spark.createDataFrame([("micro",)], "type_code string"), areas).collect()}
    known = ("Caf\u00e9 Bar", "micro", "X", "\u00c9tat", "Land", "12", "5551234567", "a.example", 11.5, 1.5)
    assert got == {"a": known, "b": known, "c": known, "d": (None, None, None, None, "Land", None, None, None, None, None)}


def test_group_medians_match_numpy(spark):
    rnd = random.Random(1)
    rows = [("big", rnd.random()) for _ in range(1001)] + [("even", float(x)) for x in (1, 2, 3, 10)] + [("one", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.v for r in S.group_medians(df, ["g"], "v").collect()}
    for g in ("big", "even", "one"):
        assert math.isclose(got[g], float(np.median([v for k, v in rows if k == g])))


def test_connected_components_equal_union_find(spark):
    rnd = random.Random(9)
    edges = [(f"v{rnd.randrange(300):03d}", f"v{rnd.randrange(300):03d}") for _ in range(260)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    verts = {v for e in edges if e[0] != e[1] for v in e}
    comp = {}
    for v in verts:
        comp.setdefault(find(v), []).append(v)
    exp = {v: min(members) for members in comp.values() for v in members}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.label for r in M.connected_components(df).collect()}
    assert got == exp


def test_components_of_a_long_path_take_few_rounds(spark, monkeypatch):
    ids = random.Random(3).sample(range(10 ** 6), 2000)
    rounds, frame = [], type(spark.range(1))
    is_empty = frame.isEmpty
    monkeypatch.setattr(frame, "isEmpty", lambda self: rounds.append(1) or is_empty(self))
    got = M.connected_components(spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")).collect()
    assert {r.label for r in got} == {min(ids)} and len(got) == 2000
    assert 3 < len(rounds) < 30


def _jaccard(a, b):
    def grams(s):
        return {s} if len(s) < 3 else {s[i:i + 3] for i in range(len(s) - 2)}
    ga, gb = grams(a), grams(b)
    return len(ga & gb) / len(ga | gb)


def test_name_near_duplicates_recall_and_exactness(spark):
    rnd = random.Random(4)
    # Made-up brewery names for the test.
    words = ["copper", "barn", "pub", "brewery", "lantern", "wheel", "river"]
    rows = []
    for i in range(300):
        base = " ".join(rnd.sample(words, 3))
        name = base if rnd.random() < 0.5 else base + rnd.choice(["", " co", "s", " llc"])
        rows.append((f"b{i:03d}", name, rnd.choice(["Calvessa", "Ashmoor"])))
    df = spark.createDataFrame(rows, "id string, name string, state string")
    got = {(r.id_a, r.id_b): r.jaccard for r in M.name_near_duplicates(df).collect()}
    exp = {}
    for a, b in itertools.combinations(rows, 2):
        if a[2] == b[2]:
            j = _jaccard(a[1], b[1])
            if j >= 0.8:
                exp[tuple(sorted((a[0], b[0])))] = j
    assert all(math.isclose(got[k], _jaccard(dict((r[0], r[1]) for r in rows)[k[0]],
                                              dict((r[0], r[1]) for r in rows)[k[1]])) for k in got)
    assert all(v >= 0.8 for v in got.values())
    assert len(set(got) & set(exp)) >= 0.95 * len(exp) and len(exp) > 50
