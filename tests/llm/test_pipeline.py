"""The stages of the corpus pipeline on small documents made up for these tests."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, probabilities string, had_text int, n_chars long"
RNG = np.random.default_rng(8)
WORDS = [f"w{i}" for i in range(300)]


def line(n=12):
    return " ".join(RNG.choice(WORDS, n))


BENCHMARK, OTHER_ITEM = line(), line()


def rows_of(*texts):
    return [(i, t, "clash", i, len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labelled documents, of which every fifth holds a made-up bad word, and a benchmark."""
    folder = str(tmp_path_factory.mktemp("tables"))
    clean = [line() + "\n" + line() for _ in range(300)]
    texts = [t + " badword badword" * (i % 5 == 0) for i, t in enumerate(clean)]
    texts += [texts[1], None, "", line() + "\n" + BENCHMARK, BENCHMARK + "\n" + OTHER_ITEM]
    spark.createDataFrame(rows_of(*texts), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, BENCHMARK), (2, OTHER_ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def left(docs):
    assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return {r["doc_id"]: r for r in docs.collect()}


def test_toxic_documents_go(spark, tables):
    found = left(pipeline.drop_toxic(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables))
    assert set(range(305)) - set(found) == set(range(0, 300, 5)) and found[1]["probabilities"] == "clash"


def test_documents_of_repeated_lines_only_go(spark, tables):
    first, second, third = line(), line(), line()
    found = left(pipeline.drop_repeated_lines(spark, spark.createDataFrame(
        rows_of(f"{first}\n{second}", f"{second}\n\n{first}", f"{third}\n{first}", None, "", " \n"), SCHEMA), tables))
    assert {i: r["text"] for i, r in found.items()} == {0: f"{first}\n{second}", 2: third, 3: None, 4: "", 5: " \n"}
    assert found[2]["n_chars"] == len(third)


def test_one_near_duplicate_stays(spark, tables):
    words = [f"x{i}" for i in range(100)]
    texts = [" ".join(words), " ".join([*words[:50], "new", *words[51:]]), line(50), None]
    assert set(left(pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows_of(*texts), SCHEMA), tables))) == {0, 2, 3}


def test_benchmark_passages_go(spark, tables):
    found = left(pipeline.cut_benchmark(spark, spark.createDataFrame(rows_of("before " + BENCHMARK, BENCHMARK, "other", ""), SCHEMA), tables))
    assert {i: r["text"].strip() for i, r in found.items()} == {0: "before", 2: "other", 3: ""}


def test_all_stages(spark, tables):
    pieces = pipeline.run(spark, tables)
    packed = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    # Toxic documents, the copy of document 1 and the bare benchmark passage leave no piece.
    assert packed == set(range(304)) - set(range(0, 301, 5))


def test_no_documents(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
