"""Remove lines that repeat an earlier line, exactly or with one word changed.

Two lines are alike when one word was replaced, inserted or deleted between them. Such lines
share a variant: both without the replaced word, or the longer one without its extra word. So
every line gives the hashes of its variants, lines are joined on equal hashes, and the words of
both are compared. A line goes when an earlier one, by document id and then position, is alike.

One edit leaves one half of a line as it was. Only lines that share a half with a different line
can have a partner, and only their variants are made. Lines of fewer than ``least_words`` words
go only as exact repeats. Blank lines are left alone; so are null and empty texts. Groups of lines
are reduced to their earliest member before any join, so no group is ever held together or turned
into pairs. Lines are hashed once, and only the words of lines that may have a partner are read again.
Texts move in parts, and each step's shuffle files and tables go once no later step needs them, so the
disk never holds them all.

A repeated row is one document with its first copy. Rows without a doc_id keep all their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityzones.llm import tables

TEXT_PARTS = 4


def _words(line: str) -> Column:
    return F.split(F.btrim(F.col(line), F.lit(" \t\r")), " ")


def _lines(docs: DataFrame, least_words: int) -> DataFrame:
    """The lines that are not blank, with two hashes that tell them apart, and those of their halves."""
    lines = docs.where("text is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    # As a generator's output the words are split once, whatever uses them.
    return lines.select("doc_id", "line_no", F.inline(F.array(F.struct(_words("line").alias("words"))))) \
        .where(F.col("words") != F.array(F.lit(""))).select(
            "doc_id", "line_no", F.xxhash64("words").alias("key"), F.xxhash64(F.lit(1), "words").alias("check"),
            F.when(F.size("words") >= least_words, _halves("words")).alias("halves"))


def _words_of(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The words of some lines (doc_id, line_no, first, key, check). Texts are read by document."""
    asked = lines.groupBy("doc_id").agg(F.collect_list(F.struct("line_no", "first", "key", "check")).alias("asked"))
    found = docs.select("doc_id", "text").join(asked, "doc_id") \
        .select(F.inline(F.array(F.struct(F.split("text", "\n").alias("lines"), "asked")))) \
        .select("lines", F.inline("asked")) \
        .select("first", "key", "check", F.split(F.btrim(F.get("lines", "line_no"), F.lit(" \t\r")), " ").alias("words"))
    # A repeated row gives its lines once for each copy; other texts under its id give other words.
    return found.where((F.xxhash64("words") == F.col("key")) & (F.xxhash64(F.lit(1), "words") == F.col("check"))) \
        .dropDuplicates(["key", "check"])


def _halves(words: str) -> Column:
    """Hashes of the first and last words, as many as half of this line or of one a word shorter."""
    n = F.size(words)
    sizes = F.array_distinct(F.array(F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")))
    first = F.transform(sizes, lambda h: F.xxhash64(F.lit("first"), F.slice(words, F.lit(1), h)))
    last = F.transform(sizes, lambda h: F.xxhash64(F.lit("last"), F.slice(words, n - h + 1, h)))
    return F.concat(first, last)


def _variants(lines: DataFrame) -> DataFrame:
    """The hash of each line without each of its words.

    A hash is the exclusive or of the hashes of all words with their positions. Words after the
    missing one move up by one."""
    whole = Window.partitionBy("key", "check")
    upto = whole.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    words = lines.select("key", "check", "first", F.size("words").alias("n"), F.posexplode("words").alias("at", "word")) \
        .withColumn("here", F.xxhash64("word", "at")).withColumn("moved", F.xxhash64("word", F.col("at") - 1))
    before = F.bit_xor("here").over(upto).bitwiseXOR(F.col("here"))
    after = F.bit_xor("moved").over(whole).bitwiseXOR(F.bit_xor("moved").over(upto))
    return words.select("key", "check", "first", "n", "at", before.bitwiseXOR(after).alias("variant"),
                        F.bit_xor("here").over(whole).alias("full"))


def _without(words: str, at: str) -> Column:
    return F.concat(F.slice(words, F.lit(1), F.col(at)), F.slice(words, F.col(at) + 2, F.size(words)))


def _alike(lines: DataFrame, work: tables.Workspace) -> DataFrame:
    """Keys of lines with an earlier line one word away; ``lines`` are distinct."""
    variants = work.store("variants", _variants(lines))
    me = F.struct("first", "key", "check")
    # Replaced: the same word is missing from lines of one length.
    earliest = work.store("earliest", variants.groupBy("variant", "at", "n").agg(
        F.min(me).alias("other"), F.count("*").alias("c")).where("c > 1").drop("c"))
    replaced = variants.join(earliest, ["variant", "at", "n"]).where("other.first < first") \
        .select("key", "check", "at", F.lit(True).alias("own"), "other")
    # Inserted or deleted: the longer line's variant is the whole of the shorter one.
    whole = work.store("whole", variants.where("at = 0").select(
        F.col("full").alias("variant"), (F.col("n") + 1).alias("n"), me.alias("short")))
    longer = variants.join(whole, ["variant", "n"])
    deleted = longer.where("short.first < first").select(
        "key", "check", "at", F.lit(True).alias("own"), F.col("short").alias("other"))
    inserted = longer.where("short.first > first").groupBy("short").agg(F.min(F.struct(me.alias("other"), "at")).alias("x")) \
        .select("short.key", "short.check", "x.at", F.lit(False).alias("own"), "x.other")
    links = work.store("links", replaced, deleted, inserted)
    work.drop("variants", "earliest", "whole")
    texts = lines.select("key", "check", "words")
    others = texts.select(F.struct("key", "check").alias("other_key"), F.col("words").alias("others"))
    links = links.withColumn("other_key", F.struct("other.key", "other.check")) \
        .join(texts, ["key", "check"]).join(others, "other_key")
    same = F.when(F.size("words") == F.size("others"), _without("words", "at") == _without("others", "at")) \
        .when(F.col("own"), _without("words", "at") == F.col("others")).otherwise(F.col("words") == _without("others", "at"))
    return links.where(same).select("key", "check").distinct()


def repeated_lines(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """The lines to remove from each document that has any: doc_id, removed (line numbers from 0)."""
    work = tables.Workspace(docs.sparkSession)
    lines = work.store("line-hashes", _lines(docs, least_words))
    distinct = work.store("lines", lines.groupBy("key", "check").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("copies"),
        F.any_value("halves").alias("halves")))
    halves = distinct.select("key", F.explode("halves").alias("half"))
    shared = work.store("halves", halves.groupBy("half").agg(F.min("key").alias("a"), F.max("key").alias("b"))
                        .where("a != b").select("half"))
    candidates = work.store("candidates", halves.join(shared, "half").select("key").distinct())
    firsts = work.store("firsts", distinct.join(candidates, "key").select("first.doc_id", "first.line_no", "first", "key", "check"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(TEXT_PARTS))
    words = work.store("words", *(_words_of(docs.where(part == i), firsts.where(part == i)) for i in range(TEXT_PARTS)))
    work.drop("halves", "candidates", "firsts")
    near = work.store("near", _alike(words, work))
    work.drop("words", "links")
    marked = distinct.join(near.withColumn("near", F.lit(True)), ["key", "check"], "left").where("near or copies > 1")
    repeated = work.store("repeated", marked.select("key", "check", "first", "near"))
    work.drop("lines", "near")
    gone = lines.select("doc_id", "line_no", "key", "check").join(repeated, ["key", "check"]) \
        .where("near or first != struct(doc_id, line_no)")
    return gone.groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """``docs`` without the repeated lines; every row stays, if need be with an empty text."""
    gone = repeated_lines(docs, least_words).select(F.col("doc_id").alias("of"), "removed")
    removed = gone["removed"]
    # What lies between removed lines is taken in whole slices, so long texts take linear time.
    spans = F.arrays_zip(F.concat(F.array(F.lit(0)), F.transform(removed, lambda i: i + 1)).alias("start"),
                         F.concat(removed, F.array(F.lit(2**31 - 1))).alias("end"))
    kept = F.transform(F.array(F.split(docs["text"], "\n")), lambda lines: F.array_join(F.flatten(F.transform(
        spans, lambda s: F.slice(lines, s["start"] + 1, s["end"] - s["start"]))), "\n"))[0]
    text = F.when(removed.isNull(), docs["text"]).otherwise(kept)
    return docs.join(gone, docs["doc_id"] == gone["of"], "left").select(
        *(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of ``documents``: its number of lines, and the numbers of those that repeat others."""
    docs = tables.read_table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"))
    none = F.array().cast("array<int>")
    return counted.join(repeated_lines(docs), "doc_id", "left") \
        .select("doc_id", "n_lines", F.coalesce("removed", none).alias("removed")) \
        .withColumn("n_removed", F.size("removed").cast("long"))
