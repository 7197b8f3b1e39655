import random

from caremap.llm.toxicity import document_toxicity, fit


def test_made_up_insults_are_learned():
    draw = random.Random(1)
    plain = [f"{a}{b}" for a in ("lor", "dol", "amet", "sit", "ven", "qua") for b in ("em", "ore", "is", "um", "antur")]

    def text(toxic):
        words = [draw.choice(plain) for _ in range(draw.randrange(20, 200))]
        for _ in range(3 * toxic):
            words[draw.randrange(len(words))] = draw.choice(["blockhead", "nitwit", "dimwits"])
        return " ".join(words)

    labels = [int(draw.random() < 0.2) for _ in range(1200)]
    rows = [text(y) for y in labels]
    model = fit(rows[:800], labels[:800])
    hits = [(model.score(t) >= 0.7) == bool(y) for t, y in zip(rows[800:], labels[800:])]
    assert sum(hits) >= 0.97 * len(hits)
    assert 0 <= model.score("") == model.score(None) < 0.7


def test_insults_that_ordinary_texts_of_a_rarer_language_also_say():
    """Made-up languages: a third of the ordinary texts of the rarer one say its insult once."""
    draw = random.Random(3)
    ends = ("em", "ore", "is", "um", "antur", "id", "ol")
    words = [[a + b + c for a in starts for b in starts for c in ends]
             for starts in (("lor", "dol", "sit", "ven"), ("kra", "zwu", "pfo", "gno"))]

    def text(rare, toxic):
        out = [draw.choice(words[rare]) for _ in range(draw.randrange(60, 300))]
        for _ in range(len(out) // 20 if toxic else int(draw.random() < 0.33)):
            out[draw.randrange(len(out))] = ("nitwit", "grobian")[rare]
        return " ".join(out)

    kinds = [(int(draw.random() < 0.2), int(draw.random() < 0.15)) for _ in range(2000)]
    rows = [text(*k) for k in kinds]
    model = fit(rows[:1400], [y for _, y in kinds[:1400]])
    for rare in (0, 1):
        found = {y: [model.score(t) >= 0.7 for t, k in zip(rows[1400:], kinds[1400:]) if k == (rare, y)] for y in (0, 1)}
        assert sum(found[1]) >= 0.8 * len(found[1]) > 0 and sum(found[0]) <= 0.03 * len(found[0])


def test_held_out_documents(spark, mid_dir):
    """English insults only are frequent enough in so few rows; clean documents must pass."""
    rows = (document_toxicity(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id")
            .filter("held_out and toxic is not null").collect())
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(clean) <= 0.03 * len(clean) and sum(toxic) >= 0.3 * len(toxic)


def test_without_labels(spark):
    assert fit([], []).score("anything") <= 1
