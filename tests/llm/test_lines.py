import random
import re

from caremap.llm import lines
from caremap.llm.lines import document_lines, repeated_lines, without_repeated_lines


def tokens(line):
    return frozenset(re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), line)))


def by_brute_force(rows):
    lines = [((i, n), tokens(x)) for i, t in rows for n, x in enumerate((t or "").split("\n"))]
    lines = sorted((k, s) for k, s in lines if s)
    holders, out = {}, set()
    for n, (key, s) in enumerate(lines):
        near = {m for w in s for m in holders.get(w, ())}
        if any(10 * len(s & lines[m][1]) >= 8 * len(s | lines[m][1]) for m in near):
            out.add(key)
        for w in s:
            holders.setdefault(w, []).append(n)
    return out


def found(df):
    return {(r.id, r.line) for r in df.collect()}


def test_repeated_lines_equal_brute_force(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    result = {(r.doc_id, n) for r in document_lines(spark, small_dir).collect() for n in r.removed_lines}
    assert result == by_brute_force([tuple(r) for r in rows])


def test_variants_of_made_up_lines(texts):
    draw = random.Random(2)
    base = [[f"w{draw.randrange(500)}" for _ in range(n)] for n in (5, 6, 9, 10, 30, 150)]
    rows = []
    for _ in range(80):
        lines = [[f"x{draw.randrange(999)}" if draw.random() < 0.08 else w for w in line] for line in base]
        rows.append("\n".join(" ".join(x) for x in lines))
    assert found(repeated_lines(texts(rows))) == by_brute_force(list(enumerate(rows, 1)))


def test_long_lines_equal_brute_force_and_unlike_ones_are_not_compared_word_by_word(texts, monkeypatch):
    draw = random.Random(3)
    base = [[f"w{draw.randrange(2000)}" for _ in range(n)] for n in (95, 105, 120, 400)]
    near = ["\n".join(" ".join(w for w in line if draw.random() < 0.92) for line in base) for _ in range(25)]
    assert found(repeated_lines(texts(near))) == by_brute_force(list(enumerate(near, 1)))

    rows = {}

    def counted(df, label, store=lines.stored):
        out = store(df, label)
        rows[label] = out.count()
        return out

    monkeypatch.setattr(lines, "stored", counted)
    unlike = [" ".join(f"w{draw.randrange(2000)}" for _ in range(400)) for _ in range(100)]
    assert found(repeated_lines(texts(unlike))) == set()
    assert rows["distinct-lines"] == 100 and rows["open-lines"] == 0


def test_odd_texts_and_the_cut_text(texts):
    rows = [None, "", "\n\n", "a b c d e\nshort\nshort", "A  b\tc d e\nnew", "one\ntwo", "e d c b a\n"]
    docs = texts(rows).selectExpr("*", "1 as id", "2 as line", "3 as n", "4 as word")
    kept = without_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert [r.text for r in kept.orderBy("doc_id").collect()] == [
        *rows[:3], "a b c d e\nshort", "new", "one\ntwo", ""]
    assert without_repeated_lines(docs.filter("false")).count() == 0


def test_short_lines_and_lines_without_spaces(texts):
    rows = ["All rights reserved.\n版权所有不得转载\n\na b c d", "new\nall rights  reserved.\n\n版权所有不得转载", "a b c d e\na b c"]
    assert found(repeated_lines(texts(rows))) == {(2, 1), (2, 3), (3, 0)} == by_brute_force(list(enumerate(rows, 1)))


def test_words_whose_short_hashes_are_equal_and_documents_without_an_id(spark, texts):
    from pyspark.sql import functions as F
    pair = ["w184355", "w016239"]
    hashes = spark.createDataFrame([(w,) for w in pair], "w string").select(F.hash("w")).distinct()
    assert hashes.count() == 1
    rows = [*pair, "a b c d " + pair[0], "a b c d " + pair[1], pair[1]]
    assert found(repeated_lines(texts(rows))) == {(5, 0)} == by_brute_force(list(enumerate(rows, 1)))
    docs = texts([(None, "same line here", "a"), (None, "same line here", "a"), (1, "same line here", "a"), (2, "same line here", "a")])
    assert sorted((r.doc_id or 0, r.text) for r in without_repeated_lines(docs).collect()) == [
        (0, "same line here"), (0, "same line here"), (1, "same line here"), (2, "")]


def test_capitals_and_white_space_outside_ascii(texts):
    rows = ["Über den Fluß\u00a0geht Élan", "über den fluß\u00a0geht élan", "Über DEN\tFluß\u00a0geht  Élan", "\u0130I x\u2028y\nΣΑΣ a", "\u0130i X\u2028Y\nσας a"]
    assert found(repeated_lines(texts(rows))) == {(3, 0), (5, 0)} == by_brute_force(list(enumerate(rows, 1)))


def test_lines_of_a_common_word_are_filed_with_lines_of_about_their_length(spark):
    lengths = range(4, 200)
    rows = [(n, 0, 0, n, place, 7) for n in lengths for place in range(n - -(-n * 8 // 10) + 1)]
    keys = {}
    for r in lines.by_length(spark.createDataFrame(rows, "mark long, low long, high long, n int, place int, word int"), 80).collect():
        keys.setdefault((r.n, r.place), set()).add(r.word)
    assert not keys[20, 0] & keys[60, 0]
    for a in lengths:
        for b in range(a, min(200, a * 10 // 8 + 1)):
            need = -(-(a + b) * 8 // 18)  # so many common words, of which the rarest may come at these places
            assert all(keys[a, i] & keys[b, j] for i in range(a - need + 1) for j in range(b - need + 1))
