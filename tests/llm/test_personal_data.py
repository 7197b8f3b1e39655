import hashlib
import re

from caremap.llm.personal_data import document_personal_data, known_shapes, listed, luhn, other_identifiers, personal_data

SHAPES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def by_patterns(text):
    out = []
    for k, (kind, pattern) in enumerate(SHAPES.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((m.start(), k, m.end()))
    return sorted(out)


def test_known_shapes_equal_plain_patterns():
    """The values are made up for the test."""
    odd = ["a@b.c@d.e", "x@y.z_w@q.r", "a@b@c.d.e.", "@a.b", "a@b", "..a@b.c-d..e", "1.2.3.4.5.6.7.8", "1.2.3.4567", "0001.2.3.4",
           "4111 1111-1111 1111 x", "4111  1111 1111 1111", "+1 (437) 555-0689 9", "+1", "+12345678 +49 30 1234567",
           "é 1.2.3.4 😀 a@b.co", "5 +4111111111111111", "9" * 50]
    for text in odd:
        assert known_shapes(text) == by_patterns(text), text
    for long in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "@" * 300_000, "+1" * 150_000):
        known_shapes(long)


def test_spans_of_all_documents(spark, mid_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    rows = document_personal_data(spark, mid_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = by_patterns(texts[r.doc_id])
        base = ",".join(f"{list(SHAPES)[k]}:{s}:{e}" for s, k, e in spans)
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in spans) for i in range(4)]
        assert set(filter(None, base.split(","))) <= set(r.spans.split(","))


def test_context_reveals_other_identifiers(texts):
    """Made-up numbers: those without a country code are only known by the words before them."""
    rows = [f"please call me on +49 30 12345{i:02d} today" for i in range(20)]
    rows += ["please call me on 030 99887766 today", "order 030 99887766 arrived", "lot 55512345 arrived"]
    found = {r.id: r.s for r in personal_data(texts([*rows, None, ""])).select("id", listed("spans").alias("s")).collect()}
    assert found[21] == "phone:18:30" and found[1] == "phone:18:32" and found[23] == "" and len(found) == 25
    assert personal_data(texts(rows).filter("false")).count() == 0


def test_identifiers_next_to_known_values(texts):
    """Made-up numbers and addresses."""
    rows = [f"please call me on +49 30 12345{i:02d} today" for i in range(20)]
    rows += ["please call me on 030 99887766 jane@x.com", "please call me on 030 99887766\n12345 items"]
    found = {r.id: r.s for r in personal_data(texts(rows)).select("id", listed("spans").alias("s")).collect()}
    assert found[21] == "phone:18:30,email:31:41" and found[22] == "phone:18:30"
    text = "55512345;a@b.co/77712345 1.2.3.4"
    assert [text[s:e] for s, e in other_identifiers(text, known_shapes(text))] == ["55512345", "/77712345"]
