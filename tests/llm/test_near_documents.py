import random
import re

import numpy as np

from caremap.llm.near_documents import bands_for, document_components, near_duplicates, parities
from caremap.tables import read_table


def shingle_set(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def by_brute_force(rows, k, percent):
    sets = {i: shingle_set(t, k) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = {(a, b) for ids in holders.values() for a in ids[:400] for b in ids if a < b}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def found(df, id_col="id"):
    return {r[id_col]: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_components_of_the_documents_equal_brute_force(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        docs = read_table(spark, folder, "documents").select("doc_id", "text")
        if docs.count() == docs.select("doc_id").distinct().count():
            expected = by_brute_force([tuple(r) for r in docs.collect()], 3, 85)
            assert found(document_components(spark, folder), "doc_id") == expected


def test_a_large_group_of_edited_copies(spark, texts):
    """Copies of one made-up text with two words replaced: most are linked, and through others all are."""
    draw = random.Random(5)
    base = [f"w{draw.randrange(10**6)}" for _ in range(90)]
    rows = []
    for i in range(300):
        words = list(base)
        for at in draw.sample(range(90), draw.choice([1, 2, 4])):
            words[at] = f"x{draw.randrange(10**6)}"
        rows.append(" ".join(words))
    result = found(near_duplicates(texts(rows), words=3, similarity=0.85, pivot_rounds=1))
    assert result == by_brute_force(list(enumerate(rows, 1)), 3, 85)


def test_odd_texts(texts):
    rows = [None, "", " \t\n ", "One", "one", "one two", "ONE  TWO", "a b c d e f", "a b c d e f", "É b", "é b", "x" * 200_000]
    result = found(near_duplicates(texts(rows)))
    assert [result[i + 1] for i in range(3)] == [(0, 1, True), (0, 2, True), (0, 3, True)]
    assert result[5] == (1, 4, False) and result[7] == (1, 6, False) and result[9] == (2, 8, False)
    assert result[11][2] and result[12] == (1, 12, True)


def test_an_empty_table_and_clashing_columns(spark, texts):
    assert near_duplicates(texts([]).filter("false")).count() == 0
    clash = texts(["a b c d e f g", "a b c d e f g"]).selectExpr("*", "1 as id", "2 as node", "3 as band", "4 as a")
    assert found(near_duplicates(clash))[2] == (3, 1, False)


def test_bands_rise_with_falling_similarity():
    assert bands_for(0.8) > bands_for(0.85) and (1 - 0.8 ** 5) ** bands_for(0.8) <= 1e-5


def test_parities_differ_in_no_more_bits_than_the_sets_in_shingles():
    draw = np.random.default_rng(3)
    for shared, only_one, only_other in ((0, 1, 0), (140, 12, 9), (5000, 300, 500)):
        one, other = (np.concatenate([common, draw.integers(0, 2**63, n, "u8")]) for common, n in zip(
            [draw.integers(0, 2**63, shared, "u8")] * 2, (only_one, only_other), strict=True))
        unlike = sum(int(x).bit_count() for x in (parities(one) ^ parities(other)).view("u8"))
        assert 0 < unlike <= only_one + only_other
    assert not parities(np.empty(0, "u8")).any()
