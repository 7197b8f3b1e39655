"""Source divergence against counting everything in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from caremap.llm import divergence

DOCS = "text string, lang string, source string, value string"
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least_docs, top_terms):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        terms = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in LETTERS.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        groups = {g[1]: c for g, c in counts.items() if g[0] == lang}
        whole = shares(sum(groups.values(), Counter()))
        price = {g: shares(c) for g, c in groups.items()}
        for g, p in price.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), h) for h, q in price.items() if h != g]
            terms = [(p[t] - whole[t], t) for t in kept if groups[g][t] and p[t] > whole[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top_terms)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out |= {(lang, g, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def test_result_equals_plain_counting(spark):
    draw = random.Random(3)
    words = ["Der", "die", "DAS", "été", "naïve", "ÀB", "x", "y-z", "日本", "a1b", " ", "straße"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [(" ".join(draw.choices(words, range(1, len(words) + 1), k=draw.randint(0, 60))), draw.choice(["en", "de", None]),
             draw.choice(["a", "a", "a", "b", "c", None, "\U0001f600", "￮"]), "x") for _ in range(400)]
    rows += [(None, "fr", "only", None), ("", "fr", "other", None), ("one word", "fr", None, None), ("alone", "nl", "single", None)]
    rows += rows[:30] + [("long " * 50_000 + "tail", "en", "b", None)]
    frame = spark.createDataFrame(rows, DOCS)
    for least, top in ((5, 6), (1, 1000)):
        got = [tuple(r) for r in divergence.source_divergence(frame, least, top).collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected(rows, least, top)
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_blocks_do_not_change_the_sums():
    draw = np.random.default_rng(1)
    counts = draw.zipf(1.3, (700, 23)).clip(max=10**6) - 1
    wholes = counts.sum(0) + 5 * len(counts)
    price = 1 + 10**9 * (counts + 5) // wholes
    want = np.abs(price[:, :, None] - price[:, None, :]).sum(0)
    for columns in (7, 64, 10**6):
        sums = np.zeros((23, 23), "i8")
        divergence.add_differences(sums, counts, wholes, columns)
        assert (sums == want).all()
