import math

import numpy as np
from pyspark.sql import functions as F

from caremap.llm.near_vectors import near_vectors
from caremap.llm.top_vectors import nearest_vectors, top_vectors


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, id int")


def test_top_vectors_equal_brute_force(spark, mid_dir):
    rows = spark.read.parquet(f"{mid_dir}/embeddings.parquet").collect()
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in rows}
    expected = []
    for q in sorted(whole):
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(tuple(r) for r in nearest_vectors(spark, mid_dir).collect()) == expected


def test_top_vectors_of_odd_rows(spark):
    nan, big = float("nan"), 1e12
    rows = table(spark, [[1.0, 0.0], [1.0, 0.0], None, [nan, 1.0], [None, 1.0], [0.5, -0.001], [big, big]])
    found = [tuple(r) for r in top_vectors(rows, rows.filter("vec_id in (0, 2)")).orderBy("rank").collect()]
    assert found == [(0, 1, 6, 256 * 256 * 10**12), (0, 2, 1, 65536), (0, 3, 5, 32768)]
    assert top_vectors(rows.filter("false"), rows).count() == 0 and top_vectors(rows, rows.filter("false")).count() == 0


def test_links_equal_brute_force(spark):
    """Random directions with groups of copies moved a little or much, as well as scaled ones."""
    draw = np.random.default_rng(9)
    base = draw.normal(size=(300, 16))
    near = base[draw.integers(0, 40, 900)] + draw.normal(size=(900, 16)) * draw.choice([0.02, 0.15, 0.3], (900, 1))
    rows = np.concatenate([base, near, base[:50] * 7])
    v = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = v @ v.T >= 0.95
    np.fill_diagonal(linked, False)
    found = {r.id: r for r in near_vectors(table(spark, rows.tolist())).collect()}
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= linked.sum(1)).all() and got.sum() >= 0.99 * linked.sum()
    label = np.arange(len(rows))
    while True:
        new = np.minimum(label, np.where(linked, label, len(rows)).min(1))
        if (new == label).all():
            break
        label = new
    assert np.mean([found[i].component_id == label[i] for i in range(len(rows))]) > 0.98
    assert all(r.kept == (r.component_id == r.id) for r in found.values())


def test_links_of_odd_rows(spark):
    inf = float("inf")
    rows = table(spark, [[3.0, 4.0], [0.3, 0.4], [0.0, 0.0], None, [inf, 1.0], [None, 1.0], [-3.0, -4.0], [3e300, 4e300]])
    found = [tuple(r) for r in near_vectors(rows).orderBy("id").collect()]
    assert found == [(0, 2, 0, True), (1, 2, 0, False), *[(i, 0, i, True) for i in (2, 3, 4, 5, 6)], (7, 2, 0, False)]
    assert near_vectors(rows.filter("false")).count() == 0
    assert near_vectors(rows.filter(F.col("embedding").isNull())).count() == 1
