"""Personal data in texts: known shapes, and identifiers found through their context.

Emails, IP addresses, card numbers and phone numbers of known shapes are the
seeds.  The words around them are lexical patterns ("reach me at _").  Patterns
and the values that occur in them form a graph, scored in turns: a pattern is
trusted as far as its values are, a value as far as its patterns are.  Trusted
patterns then mark values of other shapes, such as a phone number without a
country code, as personal data of the same kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.llm.common import stored
from caremap.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats and fixed starts keep the search linear on very long runs of digits.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANY = re.compile(r"[0-9@]")
#: Words next to each other that all hold a digit or an at sign.
TOKEN = re.compile(r"(?<!\S)\S++")
EDGES = ".,;:!?()[]{}<>\"'|*#$&%"
LINE_BREAKS = "\n\v\f\r\x1c\x1d\x1e\x85\u2028\u2029"


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def known_shapes(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (place in ``KINDS``) and end of every valid value, in order."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        local = at - (len(text[end:at]) - len(text[end:at].rstrip(LOCAL)))
        domain = DOMAIN.match(text, at + 1) if local < at else None
        if domain:
            end = domain.end()
            found.append((local, 0, end))
        else:
            end = at + 1
        at = text.find("@", end)
    if ANY.search(text):
        for m in IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def other_identifiers(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of runs of words with digits or at signs, at least five characters, apart from known values.

    A run ends at a line break and where a known value begins or ends.
    """
    if not ANY.search(text):
        return []
    runs: list[list[int]] = []
    i = 0
    for m in TOKEN.finditer(text):
        if not ANY.search(m[0]):
            continue
        at, pieces = m.start(), []
        while i < len(known) and known[i][2] <= at:
            i += 1
        j = i
        while j < len(known) and known[j][0] < m.end():
            pieces.append((at, known[j][0]))
            at = max(at, known[j][2])
            j += 1
        for first, last in [*pieces, (at, m.end())]:
            piece = text[first:last] if first < last else ""
            start, end = first + len(piece) - len(piece.lstrip(EDGES)), first + len(piece.rstrip(EDGES))
            if start >= end or not ANY.search(piece):
                continue
            if runs and runs[-1][1] + 1 == start and text[start - 1] not in LINE_BREAKS:
                runs[-1][1] = end
            else:
                runs.append([start, end])
    return [(start, end) for start, end in runs if end - start >= 5]


def patterns_around(text: str, start: int, end: int) -> list[str]:
    """Two words before a value, and the words on either side of it."""
    before = ["", "", *text[max(0, start - 100):start].lower().split()]
    after = [*text[end:end + 50].lower().split(), ""]
    return [f"{before[-2]} {before[-1]} _", f"{before[-1]} _ {after[0]}"]


SPANS = "array<struct<start:int,kind:int,stop:int>>"
VALUES = "array<struct<start:int,kind:int,stop:int,value:string,patterns:array<string>>>"


def scan_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: id, spans of known shapes, and all values with the patterns around them."""
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())])
    value = pa.struct([*span, ("value", pa.string()), ("patterns", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, values = [], []
            for cell in batch["text"]:
                text = cell.as_py() or ""
                known = known_shapes(text)
                every = known + [(s, None, e) for s, e in other_identifiers(text, known)]
                spans.append([{"start": s, "kind": k, "stop": e} for s, k, e in known])
                values.append([{"start": s, "kind": k, "stop": e, "value": text[s:e].lower(),
                                "patterns": patterns_around(text, s, e)} for s, k, e in every])
            yield pa.record_batch([batch["id"], pa.array(spans, pa.list_(span)), pa.array(values, pa.list_(value))],
                                  names=["id", "spans", "found"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, f"id long, spans {SPANS}, found {VALUES}"))


def trusted_patterns(values: DataFrame, rounds: int = 3, support: int = 3, trust: float = 0.7) -> DataFrame:
    """pattern, kind and confidence of the patterns whose values are mostly personal data of one kind.

    ``values`` has value, kind (NULL if unknown) and pattern, one row for each
    pair that occurs.  A pattern's confidence is the sum of its values' scores
    over their number plus one; it needs a score sum of ``support``.  A value
    without a known shape scores one minus the product of its patterns' doubts.
    """
    edges = stored(values.groupBy("pattern", "value").agg(F.max("kind").alias("known")), "pattern-values")
    totals = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("all"))
    seeds = edges.filter("known is not null").select("pattern", "value", F.col("known").alias("kind"),
                                                     F.lit(1.0).alias("score"))
    unknown = edges.filter("known is null").select("pattern", "value")
    scored, patterns = seeds, None
    for _ in range(rounds):
        mass = scored.groupBy("pattern", "kind").agg(F.sum("score").alias("mass")).filter(F.col("mass") >= support)
        patterns = stored(mass.join(totals, "pattern")
                          .select("pattern", "kind", (F.col("mass") / (F.col("all") + 1)).alias("confidence"))
                          .filter(F.col("confidence") >= trust), "trusted-patterns")
        if not patterns.limit(1).count():
            break
        doubts = F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9))))
        scores = (unknown.join(patterns, "pattern").groupBy("value", "kind")
                  .agg((1 - F.exp(doubts)).alias("score")))
        scored = seeds.unionByName(unknown.join(scores, "value").select("pattern", "value", "kind", "score"))
    return patterns


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **scoring) -> DataFrame:
    """Per row of ``docs``: id, base (spans of known shapes) and spans (with those that patterns add).

    Spans are structs of start, kind (place in ``KINDS``) and stop in code
    points, in order.  A NULL or empty text has none; ids must be unique; very
    long texts are read whole; an empty table gives an empty result.
    """
    scanned = stored(scan_texts(docs, id_col, text_col), "scanned-texts")
    values = scanned.select("id", F.explode("found").alias("v")).select("id", "v.*")
    patterns = trusted_patterns(values.select("value", "kind", F.explode("patterns").alias("pattern")), **scoring)
    best = F.max_by("kind", F.struct("confidence", -F.col("kind")))
    added = (values.filter("kind is null").select("id", "start", "stop", F.explode("patterns").alias("pattern"))
             .join(patterns, "pattern").groupBy("id", "start", "stop").agg(best.alias("kind"))
             .groupBy("id").agg(F.collect_list(F.struct("start", "kind", "stop")).alias("added"))
             .withColumnRenamed("id", "_id"))
    joined = scanned.join(added, F.col("id") == F.col("_id"), "left")
    every = F.array_sort(F.concat("spans", F.coalesce("added", F.array().cast(SPANS))))
    return joined.select("id", F.col("spans").alias("base"), every.alias("spans"))


def listed(spans: str):
    """kind:start:end of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.stop)), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents: counts by kind, a digest of the known shapes, and all spans."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {i})) as long)").alias(f"n_{k}")
              for i, k in enumerate(KINDS)]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
