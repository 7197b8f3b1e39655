import corpus_pipeline


def test_near_duplicates_among_rows_without_id_and_repeated_rows(spark, texts):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(3, "x y z", "a"), (3, "x y z", "a"), (None, long, "a"), (None, long + " end", "a"), (None, "p q", "a"),
            (5, "p q", "b"), (6, None, None), (6, None, None), (None, None, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, texts(rows), "")
    found = sorted(map(tuple, kept.collect()), key=str)
    assert kept.columns == ["doc_id", "text", "source"]
    assert [r for r in found if r[1] not in (long, long + " end")] == sorted(
        [(3, "x y z", "a"), (5, "p q", "b"), (6, None, None), (None, None, None)], key=str)
    assert len(found) == 5
