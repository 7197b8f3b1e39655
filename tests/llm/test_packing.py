from collections import Counter, defaultdict

from caremap.llm.packing import best_fit, pack, packed_documents


def plain_best_fit(items, capacity, per_source):
    bins, out = [], []
    for size, cluster, source in items:
        fits = [(capacity - sum(x[0] for x in b), n) for n, b in enumerate(bins)
                if capacity - sum(x[0] for x in b) >= size and all(x[1] != cluster for x in b)
                and sum(x[2] == source for x in b) < per_source]
        n = min(fits)[1] if fits else len(bins)
        if not fits:
            bins.append([])
        bins[n].append((size, cluster, source))
        out.append(n)
    return out


def test_the_tightest_compatible_bin_is_chosen():
    items = sorted(((i * 37 % 50 + 1, i % 23, i % 3) for i in range(400)), reverse=True)
    assert best_fit(*map(list, zip(*items)), 60, 2) == plain_best_fit(items, 60, 2)


def test_all_words_are_placed_once_without_conflicts(spark, mid_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    held, words = defaultdict(list), Counter()
    for r in packed_documents(spark, mid_dir).collect():
        words[r.doc_id] += r.words
        assert r.first_word == r.piece * 2048
        if r.bin is not None:
            held[r.bin].append(r)
    assert words == {i: len((d.text or "").encode().split()) for i, d in docs.items()}
    for rows in held.values():
        assert sum(r.words for r in rows) <= 2048 and sorted(r.position for r in rows) == list(range(len(rows)))
        assert max(Counter(docs[r.doc_id].source for r in rows).values()) <= 3
        assert len({docs[r.doc_id].text.lower() for r in rows}) == len(rows)
    assert len(held) < 1.35 * sum(words.values()) / 2048 + 1


def test_odd_rows(texts):
    rows = [(1, None, None), (2, "", "a"), (3, "x " * 25, "a"), (4, "y z", None), (4, "y z", None)]
    found = sorted(tuple(r)[:4] + (r.bin is None,) for r in pack(texts(rows), capacity=10).collect())
    assert found == [(1, 0, 0, 0, True), (2, 0, 0, 0, True), (3, 0, 0, 10, False), (3, 1, 10, 10, False),
                     (3, 2, 20, 5, False), (4, 0, 0, 2, False), (4, 0, 0, 2, False)]
    assert pack(texts(rows).filter("false")).count() == 0
