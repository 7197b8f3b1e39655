"""Removing near-duplicate lines by an exact set-similarity join.

A line is the set of its distinct lower-cased words.  It is removed if an
earlier line (by document id, then line number) is the same or has a Jaccard
similarity of at least the threshold.

Words are ordered by rarity.  Two similar lines must share one of their rarest
words, so each line is only filed under a short prefix of them, together with
lines of about its length.  Lines filed together are sorted out by the places of
their rarest common word and by the parities of their words, which never reject
a similar pair.  Only lines that then still have a possible partner are compared
on their full sets.

Equal lines are one to the join, and it asks only whether a partner exists, so
neither a line that occurs everywhere nor a large group of variants is ever
expanded into pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.llm.common import LOWER, UPPER, stored
from caremap.tables import read_table

#: Word counts are kept for this many classes of words, whatever the number of words.
CLASSES = 1 << 16
#: Lines of at least MEDIUM words need 128 parities to be told apart, those of LONG also the ones in the columns MORE.
MEDIUM, LONG, MORE = 64, 100, [f"more{i}" for i in range(8)]
SAME = ["mark", "low", "high", "n"]
#: Lines of these characters alone have no white space but blanks, and lower-casing changes only their A-Z.
PLAIN = r"\A[ -~\u00A0-\u00BF\u00DF-\u00FF\u2010-\u2027]*\z"


def distinct_words(line: Column) -> Column:
    """The distinct lower-cased words of a line."""
    return F.array_distinct(F.array_remove(split_words(line), ""))


def split_words(line: Column) -> Column:
    """The lower-cased words of a line; some may be empty."""
    spaces = "\t\n\v\f\r"
    any_line = F.translate(line, UPPER + spaces, LOWER + " " * len(spaces))  # much slower
    return F.split(F.when(line.rlike(PLAIN), F.lower(line)).otherwise(any_line), " ")


def words_of(line: Column) -> Column:
    """64-bit hashes of the distinct words of a line."""
    # Numbers are told apart faster than texts, so the empty word is dropped by its hash.
    hashes = F.transform(split_words(line), lambda w: F.xxhash64(w))
    return F.array_distinct(F.array_remove(hashes, F.xxhash64(F.lit(""))))


def exploded_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return (docs.filter(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line", "text")))


def rarity(docs: DataFrame, text_col: str) -> list[int]:
    """For every class of words a number from 1 to 127 that grows with how often they occur.

    It only decides under which words lines are filed, so the plainest way to split words will do.
    """
    words = F.explode(F.split(F.replace(F.lower(F.col(text_col)), F.lit("\n"), F.lit(" ")), " "))
    counts = (docs.select(words.alias("word")).groupBy(F.xxhash64("word").bitwiseAND(F.lit(CLASSES - 1)).alias("class"))
              .agg(F.count("*").alias("n")).collect())
    out = [1] * CLASSES
    for row in counts:
        out[row["class"]] = min(127, 1 + int(3 * math.log2(row["n"])))
    return out


def by_rarity(words: str, ranks: list[int]) -> Column:
    """The words, rarest first, each as a long: its rank above 56 bits of its hash."""
    table = F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<bigint>")  # Spark makes it one constant

    def key(w: Column) -> Column:
        rank = F.get(table, w.bitwiseAND(F.lit(CLASSES - 1)).cast("int"))
        return F.shiftleft(rank, 56).bitwiseOR(w.bitwiseAND(F.lit((1 << 56) - 1)))

    return F.sort_array(F.transform(words, key))


def word_only(ranked: Column) -> Column:
    """32 bits of the hash in a value of ``by_rarity``, to file lines by."""
    return (ranked.bitwiseAND(F.lit(0xFFFFFFFF)) - 2**31).cast("int")


def parities(words: str, counts: str = "1L") -> Column:
    """64 bits, each telling whether an odd number of words have it; ``counts``: SQL, 1 for each word ``w`` to look at, else 0."""
    return F.expr(f"aggregate({words}, 0L, (bits, w) -> bits ^ shiftleft({counts}, cast(w & 63L as int)))")


def alike(percent: int, columns: list[str]) -> str:
    """SQL: the parities of lines ``l`` and ``r`` don't rule out that they are similar enough."""
    unlike = " + ".join(f"bit_count(l.{c} ^ r.{c})" for c in columns)  # never more than the words that only one line has
    return f"({unlike}) * {100 + percent} <= (l.n + r.n) * {100 - percent}"


def possible(percent: int) -> str:
    """SQL: lines ``l`` and ``r``, filed under their rarest common word, may be similar enough."""
    # They have no rarer word in common, so they share at most the words from that place on.
    return (f"least(l.n - l.place, r.n - r.place) * {100 + percent} >= (l.n + r.n) * {percent}"
            f" and if((l.n < {MEDIUM}) = (r.n < {MEDIUM}), {alike(percent, ['low', 'high'])},"
            f" bit_count(l.low ^ l.high ^ r.low ^ r.high) * {100 + percent} <= (l.n + r.n) * {100 - percent})")


def by_length(filed: DataFrame, percent: int) -> DataFrame:
    """Lines filed under a word, filed under the word and the lengths of the longer line of a pair instead.

    A line is filed under its own length, and as the shorter one under those that
    ``possible`` allows a longer line to have.
    """
    def lengths(n: str) -> str:
        return f"cast(floor(log(1.5, {n})) as int)"

    longest = f"greatest(n, (n - place) * {100 + percent} div {percent} - n)"
    return (filed.withColumn("length", F.explode(F.expr(f"sequence({lengths('n')}, {lengths(longest)})")))
            .select(*SAME, "place", F.hash("word", "length").alias("word")))


def with_earlier_match(lines: DataFrame, percent: int, first_words: int = 3) -> DataFrame:
    """The lines, by their ``SAME`` columns, that are similar to an earlier one.

    Words have to travel with a line to be compared, so a line is first filed
    under its few rarest words alone, where nearly all that have a match find
    it.  Only the others, and lines that could still match them, are then filed
    under their whole prefixes.
    """
    earlier = "(r.id < l.id or r.id = l.id and r.line < l.line)"
    pair = (f"l.word = r.word and l.mark != r.mark and {earlier} and {possible(percent)}"
            f" and (least(l.n, r.n) < {LONG} or {alike(percent, MORE)})")
    common = "size(array_intersect(l.words, r.words))"
    similar = F.expr(f"{pair} and {common} * {100 + percent} >= (l.n + r.n) * {percent}")
    key = ["id", "line", *SAME]
    hashes = F.when(F.col("n") >= LONG, F.transform("words", lambda w: F.xxhash64(w)))
    more = [parities("hashes", f"if(shiftright(w, 6) & {len(MORE) - 1}L = {i}, 1L, 0L)").alias(c) for i, c in enumerate(MORE)]
    lines = stored(lines.withColumn("hashes", hashes).select(*key, *more, "words", "prefix"), "line-sets")

    def filed(rows: DataFrame, *more: str, prefix: str = "prefix") -> DataFrame:
        return rows.select(*key, *MORE, *more, F.posexplode(F.expr(prefix)).alias("place", "word"))

    few = filed(lines, "words", prefix=f"slice(prefix, 1, {first_words})")
    quick = stored(few.alias("l").join(few.alias("r"), similar, "left_semi").select(*SAME).distinct(), "near-lines")
    rest = lines.join(quick, SAME, "left_anti")
    open_ones, all_ones = filed(rest).alias("l"), filed(lines).alias("r")
    later = stored(open_ones.join(all_ones, F.expr(pair), "left_semi").select(*key).distinct(), "open-lines")
    before = all_ones.join(filed(lines.join(later, key, "left_semi")).alias("l"), F.expr(pair), "left_semi").select(*key).distinct()
    late = (filed(lines.join(later, key, "left_semi"), "words").alias("l")
            .join(filed(lines.join(before, key, "left_semi"), "words").alias("r"), similar, "left_semi").select(*SAME).distinct())
    return quick.unionByName(late)


def repeated_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and line (from 0) of every line that has an earlier match.

    Lines without words are left alone.  NULL and empty texts have no others.
    Documents without an id keep all their lines and are compared with none.
    Other ids must be unique; an empty table gives an empty result.
    """
    ranks = rarity(docs, text_col)
    counted = (exploded_lines(docs, id_col, text_col).withColumn("words", words_of(F.col("text"))).drop("text")
               .withColumn("n", F.size("words")))
    prefix = F.expr(f"n - (n * {percent} + 99) div 100 + 1").cast("int")
    # Blank lines go after the write: a filter before it would make Spark split every line twice.
    lines = stored(counted.withColumn("sorted", by_rarity("words", ranks)).select(
        "id", "line", "n", F.xxhash64("sorted").alias("mark"), parities("words").alias("all"),
        F.when(F.col("n") < MEDIUM, F.lit(0).cast("long")).otherwise(parities("words", "shiftright(w, 6) & 1L")).alias("low"),
        F.transform(F.slice("sorted", F.lit(1), prefix), word_only).alias("prefix"))
        .select("id", "line", "n", "mark", "low", F.col("all").bitwiseXOR(F.col("low")).alias("high"), "prefix"), "line-words"
    ).filter("n > 0")
    first = F.min(F.struct("id", "line", "prefix"))
    distinct = stored(lines.groupBy(*SAME).agg(first.alias("first")).select(*SAME, "first.*"), "distinct-lines")
    # Both sides of the joins below use the same columns in the order of the files, so that Spark shuffles them once.
    # Lines of so few words that one more or less makes them unlike can only equal others, which is settled already.
    filed = distinct.filter(f"n * {100 - percent} >= {percent}").select(*SAME, F.posexplode("prefix").alias("place", "word"))
    filed = by_length(filed, percent)
    some = (filed.alias("l").join(filed.alias("r"), F.expr(
        f"l.word = r.word and l.mark != r.mark and {possible(percent)}"), "left_semi").select("mark").distinct())
    some = stored(distinct.join(some, "mark", "left_semi"), "lines-with-partners")
    # The lines to compare go to their documents, so that texts are shuffled once and only their words from there on.
    wanted = some.groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("line", *SAME, "prefix")).alias("_wanted"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    full = (texts.join(wanted, F.col("id") == F.col("_id")).select("id", F.split("text", "\n").alias("text"), "_wanted")
            .select("id", "text", F.inline("_wanted"))
            .select("id", "line", *SAME, distinct_words(F.get("text", F.col("line"))).alias("words"), "prefix"))
    near = stored(with_earlier_match(full, percent), "similar-lines").withColumn("near", F.lit(True))
    verdicts = (distinct.select(*SAME, F.col("id").alias("first_id"), F.col("line").alias("first_line"))
                .join(near, SAME, "left"))
    return (lines.select("id", "line", *SAME).join(verdicts, SAME)
            .filter("near or id != first_id or line != first_line").select("id", "line"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rule) -> DataFrame:
    """``docs`` with repeated lines cut from the text; all rows and columns stay."""
    gone = (stored(repeated_lines(docs, id_col=id_col, text_col=text_col, **rule), "repeated-lines")
            .groupBy(F.col("id").alias("_id")).agg(F.collect_set("line").alias("_gone")))
    kept = F.filter(F.split(F.col(text_col), "\n"), lambda x, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(gone, F.col(id_col) == F.col("_id"), "left")
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its lines and which of them repeat earlier ones."""
    docs = read_table(spark, tables_dir, "documents")
    gone = repeated_lines(docs).groupBy("id").agg(F.sort_array(F.collect_list("line")).alias("removed"))
    sizes = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return (sizes.join(gone, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed_lines")))
