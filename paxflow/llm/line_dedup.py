"""Removal of lines that nearly repeat an earlier line, as an exact set-similarity join.

A line is the set of its words (lower case, split at spaces). It is removed if an earlier
line, by document and line number, has a Jaccard similarity of at least ``threshold``;
equal lines are a special case. Lines without words always stay. Null and empty texts
have no lines to remove; repeated documents lose all lines that the first one has.

Words are ordered from rare to frequent. Two similar lines then share a word among the
first few of each (the prefix filter), so lines meet by these words only. A pair is
dropped before its words are compared if the lengths differ too much, if too few words
can be shared from the meeting word on (the positional filter), or if the parity bits of
the sets show too many differences. Long lines have more such bits, so that hardly any
unlike lines become a pair, however many lines share a word.

Stored and shuffled tables hold the first few words of a line only. Lines meet by one part of the
words after the other. Those in pairs are read again, to compare their whole sets of words.

Copies of a line meet once. Where more than ``COMMON`` lines share a word, each is first compared with
the earliest of them only. Most of a group's members are settled by that, so the group is
never paired out; the lines still open then meet all others.

Everything runs as DataFrame operations in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .names import unused_name
from .storage import stored

THRESHOLD = 0.8
#: Word counts are kept by hash slot, so the table that all tasks get has this many rows.
SLOTS = 1 << 18
MOST_COUNT = 2**22 - 1
#: A word among the first of more lines than this has its lines compared with the earliest first.
COMMON = 20
#: Lines meet by one part of the words after the other, as the words of all lines take much disk.
PARTS = 4
#: Lines of more words than this have 256 parity bits, as the differences of long lines soon fill 64.
LONG = 40
#: The first holds 64 bits of all words. The others, null for short lines, hold those of three quarters of them.
PARITIES = ["parity", "parity1", "parity2", "parity3"]


def _split(text: Column) -> Column:
    """The lines of a text in lower case; tabs and carriage returns count as spaces."""
    return F.split(F.lower(F.replace(F.replace(text, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))), "\n")


def _words(line: Column) -> Column:
    """Hashes of the different words of a line."""
    return F.array_distinct(F.transform(F.array_remove(F.split(line, " "), ""), lambda w: F.xxhash64(w)))


def _slot(word_hash: Column) -> Column:
    return F.pmod(word_hash, F.lit(SLOTS)).cast("int")


def _slot_counts(docs: DataFrame) -> Column:
    """The number of words in every hash slot, in slot order, as a constant."""
    words = docs.select(F.explode(F.split(F.replace(F.lower("text"), F.lit("\n"), F.lit(" ")), " ")).alias("word"))
    found = words.groupBy(_slot(F.xxhash64("word")).alias("slot")).agg(F.count("*").alias("n")).collect()
    counts = dict(found)
    return F.split(F.lit(",".join(str(min(counts.get(i, 0), MOST_COUNT)) for i in range(SLOTS))), ",").cast("array<bigint>")


def _needed(a: Column, b: Column, threshold: float) -> Column:
    """Least number of shared words of sets with ``a`` and ``b`` words."""
    return F.ceil((a + b) * (threshold / (1 + threshold)) - 1e-9)


def _parity(words: Column) -> Column:
    """64 bits, each telling whether an odd number of the words belong to it."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)).cast("int"))))


def _signatures(docs: DataFrame, threshold: float) -> DataFrame:
    """Every line with a word: at, copy_id (equal for equal lines), size, ``PARITIES``, and its rarest words as ``prefix``."""
    counts = _slot_counts(docs)
    # A word becomes one number: its slot's count, then bits of its hash. Numbers so sort by rarity.
    number = lambda w: F.shiftleft(F.get(counts, _slot(w)), 41).bitwiseOR(w.bitwiseAND(F.lit(2**41 - 1)))
    lines = docs.select("doc_id", F.posexplode(_split(F.col("text"))).alias("line_no", "line"))
    lines = lines.withColumn("line", F.trim("line")).where("line <> ''")
    lines = lines.select(F.struct("doc_id", "line_no").alias("at"), F.struct(F.xxhash64("line").alias("h"), F.hash("line").alias("g"))
                         .alias("copy_id"), F.explode(F.array(_words(F.col("line")))).alias("words"))  # exploded, so that it is computed once
    size = F.size("words")
    prefix = F.slice(F.sort_array(F.transform("words", number)), F.lit(1), (size - F.ceil(size * threshold - 1e-9) + 1).cast("int"))
    quarter = lambda i: F.filter("words", lambda w: F.shiftright(w, 6).bitwiseAND(F.lit(3)) == i)
    parities = [_parity(F.col("words")), *[F.when(size > LONG, _parity(quarter(i))) for i in (1, 2, 3)]]
    return lines.select("at", "copy_id", size.alias("size"), *[bits.alias(name) for bits, name in zip(parities, PARITIES)],
                        prefix.alias("prefix"))


def _may_be_similar(x: Callable[[str], Column], y: Callable[[str], Column], threshold: float) -> Column:
    """Whether the sizes and parity bits of two lines allow them to be similar; ``x`` and ``y`` give their columns."""
    most = x("size") + y("size") - 2 * _needed(x("size"), y("size"), threshold)
    every, *quarters = [x(name).bitwiseXOR(y(name)) for name in PARITIES]
    first = reduce(Column.bitwiseXOR, quarters, every)
    apart = sum((F.bit_count(bits) for bits in quarters), F.bit_count(first))
    return ((x("size") >= y("size") * threshold - 1e-9) & (y("size") >= x("size") * threshold - 1e-9)
            & (F.bit_count(every) <= most) & F.coalesce(apart <= most, F.lit(True)))


def _similar(docs: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The later lines (at) of the pairs (earlier, at) that are similar. Only lines in pairs are read again."""
    pairs = stored(pairs.distinct(), "line-pairs")
    wanted = pairs.select(F.explode(F.array("earlier", "at")).alias("at")).distinct()
    wanted = stored(wanted.groupBy(F.col("at.doc_id").alias("id")).agg(F.collect_list("at.line_no").alias("numbers")), "lines-to-compare")
    found = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("id"))).select("doc_id", "numbers", _split(F.col("text")).alias("lines"))
    found = found.select("doc_id", "lines", F.explode("numbers").alias("line_no"))
    found = found.select(F.struct("doc_id", "line_no").alias("at"), F.explode(F.array(_words(F.get("lines", F.col("line_no"))))).alias("words"))
    words = stored(found, "words").select("at", "words")  # aliased, not renamed, so that Spark shuffles it once for both joins
    both = pairs.alias("p").join(words.alias("x"), F.col("p.at") == F.col("x.at")).join(words.alias("y"), F.col("p.earlier") == F.col("y.at"))
    shared = F.size(F.array_intersect("x.words", "y.words"))
    return both.where(shared >= _needed(F.size("x.words"), F.size("y.words"), threshold)).select("p.at").distinct()


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, line_no) of every line to remove from (doc_id, text); line_no counts from 0."""
    docs = docs.select("doc_id", "text")
    every = stored(_signatures(docs, threshold), "lines")
    lines = every.groupBy("copy_id").agg(F.min(F.struct("at", "size", *PARITIES, "prefix")).alias("first"))
    prefixes = stored(lines.select("copy_id", "first.*"), "different-lines")

    def entries(prefixes: DataFrame, part: int) -> DataFrame:
        found = prefixes.select("at", "size", *PARITIES, F.posexplode("prefix").alias("place", "word"))
        return found.where(F.pmod("word", F.lit(PARTS)) == part)

    def in_parts(step: Callable[[int], DataFrame], name: str) -> DataFrame:
        """What ``step`` finds for every part of the words. Only one part's entries are on disk at a time."""
        return reduce(DataFrame.unionByName, [stored(step(part), name) for part in range(PARTS)])

    def later(a: str, b: str) -> Column:
        """Whether the line of entry ``b`` comes after that of ``a`` and may be similar to it; settled lines never are as ``b``."""
        x, y = (lambda c: F.abs(f"{a}.{c}") if c == "size" else F.col(f"{a}.{c}")), (lambda c: F.col(f"{b}.{c}"))
        possible = F.least(x("size") - x("place"), y("size") - y("place")) >= _needed(x("size"), y("size"), threshold)
        return (x("at") < y("at")) & possible & _may_be_similar(x, y, threshold)

    def with_earliest(part: int) -> DataFrame:
        """Pairs of the lines that share a common word, each with the earliest of them."""
        found = entries(prefixes, part).select("word", F.struct("at", "size", *PARITIES, "place").alias("b"))
        word = Window.partitionBy("word")
        found = found.select("b", F.min("b").over(word).alias("a"), F.count("*").over(word).alias("n")).where(F.col("n") > COMMON)
        return found.where(later("a", "b")).select(F.col("a.at").alias("earlier"), F.col("b.at").alias("at")).distinct()

    settled = stored(_similar(docs, in_parts(with_earliest, "line-pairs"), threshold), "similar-lines")
    marked = prefixes.drop("copy_id").join(settled.withColumn("similar", F.lit(True)), "at", "left")
    # Settled lines get a negative size. With the same columns on both sides of the next join, Spark shuffles them once.
    size = F.when(F.col("similar"), -F.col("size")).otherwise(F.col("size"))
    marked = stored(marked.select("at", size.alias("size"), *PARITIES, "prefix"), "open-lines")

    def other_pairs(part: int) -> DataFrame:
        found = entries(marked, part)
        pairs = found.alias("a").join(found.alias("b"), "word").where(later("a", "b"))
        return pairs.select(F.col("a.at").alias("earlier"), F.col("b.at").alias("at")).distinct()

    rest = stored(_similar(docs, in_parts(other_pairs, "line-pairs"), threshold), "similar-lines")
    similar = settled.unionByName(rest).withColumn("similar", F.lit(True))

    decided = prefixes.select("copy_id", F.col("at").alias("first")).join(similar.withColumnRenamed("at", "first"), "first", "left")
    found = every.select("at", "copy_id").join(decided, "copy_id")
    return found.where(F.col("similar") | (F.col("at") != F.col("first"))).select("at.doc_id", "at.line_no")


def removed_by_document(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, removed_lines): the numbers of the lines to remove, for documents that have any."""
    return repeated_lines(docs, threshold).groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")).alias("removed_lines"))


def without_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the repeated lines cut out of their texts; a text may become empty."""
    lines = unused_name(docs, "removed_lines")
    removed = removed_by_document(docs, threshold).withColumnRenamed("removed_lines", lines)
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(lines, i))
    text = F.when(F.col(lines).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(removed, "doc_id", "left").withColumn("text", text).select(*docs.columns)
