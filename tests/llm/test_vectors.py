"""Vector search against brute force, with ties, copies and unusable vectors."""

import numpy as np

from dispensary.llm import neighbours, topk

NAN, INF = float("nan"), float("inf")


def vectors(n=3000, width=16):
    random = np.random.default_rng(6)
    centres = random.normal(size=(30, width))
    rows = centres[random.integers(0, 30, n)] + random.normal(size=(n, width)) * 0.4
    rows = (rows / np.linalg.norm(rows, axis=1)[:, None]).astype(np.float32)
    rows[100:900] = rows[100]  # copies
    return [(i, r.tolist(), "x") for i, r in enumerate(rows)]


def unusable(width=16):
    return [(90_000, None, "x"), (90_050, [0.0] * width, "x"), (90_100, [NAN] + [1.0] * (width - 1), "x"),
            (90_150, [INF] + [1.0] * (width - 1), "x"), (90_200, [None] + [1.0] * (width - 1), "x")]


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")


def test_nearest_neighbours(spark):
    rows = vectors()
    table = frame(spark, rows + unusable())
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    ids = np.array([r[0] for r in rows])
    matrix = np.array([r[1] for r in rows], dtype=np.float64)
    hits = total = 0
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == {i for i in ids.tolist() if i % 50 == 0}
    for query, mine in got.items():
        cosines = (matrix * matrix[query]).sum(axis=1) / np.sqrt((matrix**2).sum(axis=1) * (matrix[query]**2).sum())
        order = [i for i in np.lexsort((ids, -np.round(cosines, 12))) if i != query][:5]
        mine.sort()
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        for _, vec, score in mine:
            assert abs(score - cosines[vec]) < 1e-12
        hits += len({m[1] for m in mine} & set(order))
        total += 5
    assert hits / total >= 0.9


def test_queries_in_blocks_find_the_same(spark, monkeypatch):
    table = frame(spark, vectors(1500))
    search = lambda: {tuple(r) for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()}
    whole = search()
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 10)
    assert search() == whole and len(whole) == 75 * 5


def test_top_products(spark):
    rows = vectors()
    table = frame(spark, rows + unusable())
    found = topk.top_products(table, table.where("vec_id % 50 = 0"))
    rows = [*rows, unusable()[1]]  # a vector of zeros can be scored
    ids = np.array([r[0] for r in rows])
    matrix = np.floor(np.array([r[1] for r in rows], dtype=np.float64) * 256).astype(np.int64)
    want = set()
    for at in np.flatnonzero(ids % 50 == 0):
        scores = matrix @ matrix[at]
        best = [i for i in np.lexsort((ids, -scores)) if i != at][:5]
        want |= {(int(ids[at]), n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == want


def test_few_or_no_vectors(spark):
    few = frame(spark, [(0, [1.0, 0.0], "x"), (1, [1.0, 1.0], "x"), (50, [0.0, 1.0], "x")])
    for search in (neighbours.nearest_neighbours, topk.top_products):
        found = search(few, few.where("vec_id % 50 = 0")).collect()
        assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(0, 1, 1), (0, 2, 50), (50, 1, 1), (50, 2, 0)]
        assert search(few.limit(0), few).count() == 0
        assert search(few, few.limit(0)).count() == 0


def test_products_beyond_double_precision_are_exact(spark):
    vectors = spark.createDataFrame([(1, [1000000.00390625]), (2, [1000000.00390625]), (3, [1000000.0])], "vec_id long, embedding array<double>")
    rows = topk.top_products(vectors, vectors.where("vec_id = 1")).collect()
    assert [(r.vec_id, r.score) for r in rows] == [(2, 256000001 ** 2), (3, 256000001 * 256000000)]
