import pytest
from pyspark.sql import functions as F

from caremap.llm.mixing import document_mix, mix_plan, mixed_documents, source_targets


def shares(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Targets by clamping and sharing again until no source is above its clamp."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if target[s] > most * sizes[s] + 1e-9}
        if not over:
            return target | {s: most * sizes[s] for s in full}
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100}, {"b": 5, "a": 1000, None: 50, "Z": 400, "é": 30},
                                   {"a": 7}, {"a": 0, "b": 10}])
def test_targets_equal_step_by_step_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(rows).collect()}
    assert found == pytest.approx(shares(sizes))


def test_every_source_meets_its_target_and_reruns_agree(spark, mid_dir):
    plan = document_mix(spark, mid_dir)
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    assert plan.count() == docs.count()
    assert plan.filter("taken > 2 * size or taken < 0").count() == 0
    by_source = (plan.join(docs, "doc_id").groupBy("source")
                 .agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"),
                      F.first("source_size").alias("source_size")).collect())
    assert all(abs(r.taken - r.target) <= 1 and r.size == r.source_size for r in by_source)
    assert sorted(plan.collect()) == sorted(document_mix(spark, mid_dir).collect())


def test_odd_rows(texts):
    rows = [(1, None, "a"), (2, "", None), (3, "x y", None), (3, "x y", None), (4, " \t one\x0btwo\x0c", "a")]
    plan = {(r.id, r.size, r.source_size) for r in mix_plan(texts(rows)).collect()}
    assert plan == {(1, 0, 2), (2, 0, 4), (3, 2, 4), (4, 2, 2)}
    assert mix_plan(texts(rows).filter("false")).count() == 0


def test_the_mix_repeats_whole_documents(texts):
    docs = texts([(i, "w " * (i % 7 + 1), "ab"[i % 2]) for i in range(60)]).selectExpr("*", "1 as size", "2 as id")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {r["count"] for r in mixed.groupBy("doc_id").count().collect()} <= {1, 2}
    words = mixed.select(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0]
    assert abs(words - 1.5 * sum(i % 7 + 1 for i in range(60))) <= 14


def test_the_mix_holds_rows_without_id_and_repeated_rows(texts):
    rows = [(None, "a b", "a"), (None, "c d", "a"), (3, "x y", "a"), (3, "x y", "a"), (4, None, None)]
    mixed = mixed_documents(texts(rows), share=1.0)
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(rows, key=str)
