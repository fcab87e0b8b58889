"""Turn a crawl of documents into packed training sequences.

Toxic documents go, lines seen before are taken out, one document of each near-duplicate group
stays, benchmark passages are cut out, and the rest is tokenized and packed. A document that loses
all its text on the way goes too; one that never had any stays. Each stage takes
(spark, docs, data_dir) and returns the documents that are left, with their columns; the last
returns the packed pieces. Between stages the documents are written as Parquet and read again.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.llm import tables
from cityzones.llm.decontamination import remove_benchmark
from cityzones.llm.line_duplicates import remove_repeated_lines
from cityzones.llm.near_duplicates import near_duplicates
from cityzones.llm.packing import pack
from cityzones.llm.toxicity import label_marks, score_toxicity


def _counted(docs: DataFrame) -> DataFrame:
    """Set ``n_chars``, where there is one, to the length that the text has now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def _filled(text: Column) -> Column:
    """Whether a text has more than white space."""
    return F.coalesce(text.rlike(r"\S"), F.lit(False))


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column has it."""
    while name in docs.columns:
        name += "_"
    return name


def _cut(docs: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` with cut texts, without the documents of which nothing is left."""
    mark = _free_name(docs, "had_text")
    left = cut(docs.withColumn(mark, _filled(F.col("text"))))
    return _counted(left.where(_filled(F.col("text")) | ~F.col(mark)).drop(mark))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    labels = label_marks(tables.read_table(spark, data_dir, "labels"))
    scores = _free_name(docs, "probabilities")
    return score_toxicity(docs, labels, ["junk", "toxic"], output=scores).where(F.col(scores)[1] < 0.5).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones."""
    return _cut(docs, remove_repeated_lines)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Documents without an id all stay."""
    named = docs.where("doc_id is not null")
    kept = near_duplicates(named).where("kept").select("doc_id")
    return named.join(kept, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark."""
    return _cut(docs, lambda given: remove_benchmark(given, tables.read_table(spark, data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The packed pieces of all documents."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the table ``documents``; returns the packed pieces."""
    docs = tables.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
