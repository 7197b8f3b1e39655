"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled text: one holds the
character sequences that are common in ordinary text, the other also those
that set toxic text apart: that it says far more often than ordinary text of
the same kind, such as the same language.  Every text is cut into windows of a
few words, and each window is compressed with both.  A window that gets shorter
with the toxic dictionary says things that toxic text says.  How much the
windows of a whole text gain is turned into a probability, calibrated on
labelled texts that the dictionaries in question had not seen.
"""

from __future__ import annotations

import functools
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.tables import read_table

#: Bytes in a character sequence, words in a window.  From 64 bytes on, zstandard codes a window's letters by their
#: frequency, which would drown the gains.
SEQUENCE, WINDOW = 5, 4
#: Bytes of common sequences that both dictionaries hold.
COMMON_BYTES = 1000
#: Kinds of text that are told apart, and how often one text counts for a sequence at most.
KINDS, REPEATS = 8, 3


def folded(text: str | None) -> bytes:
    """Lower-cased words between single spaces, with a space at either end."""
    return f" {' '.join((text or '').lower().split())} ".encode("utf-8", "surrogatepass")


def sequences(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct byte sequences of a folded text that don't run across words, as integers, and how often each occurs."""
    b = np.frombuffer(text, "u1")
    n = len(b) - SEQUENCE + 1
    if n < 1:
        return np.empty(0, "u8"), np.empty(0, "i8")
    code, inside = np.zeros(n, "u8"), np.ones(n, bool)
    for i in range(SEQUENCE):
        code = code << np.uint64(8) | b[i:i + n]
        if 0 < i < SEQUENCE - 1:
            inside &= b[i:i + n] != 32
    return np.unique(code[inside], return_counts=True)


@dataclass(frozen=True)
class Counts:
    """Sequences in order, how many texts hold each, how often it occurs in them, and the size of all texts."""
    keys: np.ndarray
    holders: np.ndarray
    times: np.ndarray
    texts: int
    words: int

    def times_of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.times[at], 0)


def merged(parts: list[Counts]) -> Counts:
    """Sum of counts."""
    keys, place = np.unique(np.concatenate([p.keys for p in parts]), return_inverse=True)
    holders, times = [np.bincount(place, np.concatenate(c), len(keys))
                      for c in ([p.holders for p in parts], [p.times for p in parts])]
    return Counts(keys, holders, times, sum(p.texts for p in parts), sum(p.words for p in parts))


def counted(texts: list[bytes]) -> Counts:
    """Counts of all sequences of the texts, merged in steps to bound memory."""
    total = Counts(np.empty(0, "u8"), np.empty(0), np.empty(0), 0, 0)
    for i in range(0, len(texts), 400):
        found = [(*sequences(t), len(t.split())) for t in texts[i:i + 400]]
        total = merged([total, *[Counts(k, np.ones(len(k)), np.minimum(n, REPEATS), 1, w) for k, n, w in found]])
    return total


def kinds_of(texts: list[bytes]) -> list[int]:
    """A number below ``KINDS`` for each text, the same for texts that share their common sequences (k-means)."""
    total = counted(texts)
    common = np.sort(total.keys[np.argsort(-total.holders, kind="stable")[:COMMON_BYTES // 2]])
    if not len(common):
        return [0] * len(texts)

    def unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(1e-9, np.sqrt((rows ** 2).sum(axis=1, keepdims=True)))

    x = unit(np.array([np.isin(common, sequences(t)[0], assume_unique=True) for t in texts], float))
    centres = x[[np.argmin(x @ x.mean(axis=0))]]
    while len(centres) < KINDS:
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(15):
        kind = np.argmax(x @ centres.T, axis=1)
        centres = unit(np.array([x[kind == k].sum(axis=0) if (kind == k).any() else centres[k] for k in range(KINDS)]))
    # Kinds that are much alike are one: a few common marks must not make a kind of their own.
    same = np.argmax(centres @ centres.T >= 0.7, axis=1)
    return same[np.argmax(x @ centres.T, axis=1)].tolist()


def chained(weights: dict[bytes, float]) -> bytes:
    """Dictionary content: sequences that overlap are joined, the weightiest come last, where they are cheapest."""
    left, after, before = dict(weights), {}, {}
    for s in weights:
        after.setdefault(s[:-1], []).append(s)
        before.setdefault(s[1:], []).append(s)
    pieces = []
    for start in sorted(weights, key=lambda s: (-weights[s], s)):
        if start not in left:
            continue
        piece, least = start, left.pop(start) / 3
        for options, end in ((after, True), (before, False)):
            while True:
                edge = piece[1 - SEQUENCE:] if end else piece[:SEQUENCE - 1]
                fit = [s for s in options.get(edge, ()) if left.get(s, 0) >= least]
                if not fit:
                    break
                best = max(fit, key=lambda s: (left[s], s))
                del left[best]
                piece = piece + best[-1:] if end else best[:1] + piece
        pieces.append(piece)
    return b"".join(reversed(pieces))


def train_dictionaries(toxic: list[Counts], ordinary: list[Counts], lift: float = 6.0, evidence: float = 15.0,
                       prior_words: int = 1000) -> tuple[bytes, bytes]:
    """Content of the ordinary dictionary and of the part that the toxic one adds.

    Both lists have the counts of each kind of text.  A sequence is added if in
    some kind the toxic texts say it ``lift`` times as often per word as the
    ordinary ones do, and so many of them hold it that chance would explain it
    with a likelihood of exp(-``evidence``) at most, compared with a real
    difference.  How often ordinary texts say it is smoothed with
    ``prior_words`` words of all kinds.
    """
    usual = merged(ordinary)
    special: dict[bytes, float] = {}
    for bad, plain in zip(toxic, ordinary, strict=True):
        prior = prior_words * usual.times_of(bad.keys) / max(1, usual.words)
        expected = max(1, bad.words) * (plain.times_of(bad.keys) + 0.5 + prior) / (plain.words + prior_words)
        # A sequence seldom comes alone in a text, so each text that holds it counts as one observation.
        times = np.maximum(bad.times, 1)
        sure = bad.holders * (np.log(times / expected) - 1 + expected / times)
        good = (bad.times >= lift * expected) & (sure >= evidence)
        for s, n in zip(as_bytes(bad.keys[good]), bad.holders[good].tolist(), strict=True):
            special[s] = special.get(s, 0) + n
    top = np.argsort(-usual.holders, kind="stable")[:COMMON_BYTES // 2]
    common = {s: n for s, n in zip(as_bytes(usual.keys[top]), usual.holders[top].tolist(), strict=True) if s not in special}
    return chained(common)[-COMMON_BYTES:], chained(special)


def as_bytes(sequence_codes: np.ndarray) -> list[bytes]:
    return [int(k).to_bytes(SEQUENCE, "big") for k in sequence_codes]


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        5, min_match=SEQUENCE, write_content_size=False, write_checksum=False, write_dict_id=False)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=settings)


@functools.lru_cache(maxsize=8)
def compressors(common: bytes, special: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    """With the ordinary and the toxic dictionary; made once per Python worker."""
    filler = b" " * 8  # a dictionary must not be empty
    return compressor(filler + common), compressor(special + filler + common)


def gains(text: bytes, common: bytes, special: bytes) -> tuple[float, float, float]:
    """Bytes gained per window, and the logarithms of all bytes gained and of the number of windows.

    Every window opens with a phrase that both dictionaries know: zstandard
    stores a short text as it is unless it saves a few bytes, which would hide
    small gains.
    """
    plain, toxic = compressors(common, special)
    words, opening = text.split(), common[-48:] + b" "
    windows = [opening + b" ".join(words[i:i + WINDOW]) + b" " for i in range(0, len(words), WINDOW)]
    gained = sum(max(0, len(plain.compress(w)) - len(toxic.compress(w))) for w in windows)
    # Four more windows without a gain keep one mark in a very short text from deciding alone.
    return gained / (len(windows) + 4), float(np.log1p(gained)), float(np.log1p(len(windows)))


@dataclass(frozen=True)
class ToxicityModel:
    common: bytes
    special: bytes
    weights: tuple[float, ...]

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that a text is toxic."""
        return float(probabilities(np.array([gains(folded(text), self.common, self.special)]), self.weights)[0])


def probabilities(x: np.ndarray, weights: tuple[float, ...]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ np.array(weights[1:]) + weights[0], -30, 30)))


def calibrated(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Logistic regression by Newton steps."""
    full, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = probabilities(x, tuple(w))
        slope = full.T @ (y - p) - ridge * w
        w = w + np.linalg.solve((full * (p * (1 - p))[:, None]).T @ full + ridge * np.eye(len(w)), slope)
    return tuple(w.tolist())


def fit(texts: list[str | None], toxic: list[int], folds: int = 5) -> ToxicityModel:
    """Train on labelled texts; each fold is scored with dictionaries from the others to calibrate."""
    rows = [(t, y, zlib.crc32(t) % folds) for t, y in {folded(t): y for t, y in zip(texts, toxic, strict=True)}.items()]
    parts: dict[tuple[int, int, int], list[bytes]] = {
        (f, y, k): [] for f in range(folds) for y in (0, 1) for k in range(KINDS)}
    for (t, y, f), k in zip(rows, kinds_of([t for t, _, _ in rows]), strict=True):
        parts[f, y, k].append(t)
    counts = {part: counted(found) for part, found in parts.items()}

    def trained(without: int | None) -> tuple[bytes, bytes]:
        return train_dictionaries(*[[merged([counts[f, y, k] for f in range(folds) if f != without])
                                     for k in range(KINDS)] for y in (1, 0)])

    others = [trained(f) for f in range(folds)]
    x = np.array([gains(t, *others[f]) for t, _, f in rows]).reshape(-1, 3)
    return ToxicityModel(*trained(None), calibrated(x, np.array([y for _, y, _ in rows], float)))


def fit_on_labels(docs: DataFrame, labels: DataFrame, examples: int = 6000) -> ToxicityModel:
    """Fit on at most ``examples`` labelled documents, drawn by a hash of their id.

    Rows whose label is NULL or whose ``crc32(doc_id) % 3`` is 1 are never used.
    """
    usable = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .filter(F.col("toxic").isin(0, 1) & ~held_out("doc_id")).distinct())
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(examples)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").collect()
    return fit([r.text for r in rows], [r.toxic for r in rows])


def held_out(id_col: str):
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def score_column(model: ToxicityModel, text: Column) -> Column:
    """Score of every text; NULL and empty texts are scored as texts without windows."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), score_column(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
