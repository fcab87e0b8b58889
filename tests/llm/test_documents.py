"""Document operators against brute force, on small rows made up for these tests."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cityzones.llm import (decontamination, exact_duplicates, language_model, line_duplicates, near_duplicates, packing,
                           quality, repeated_passages, tables, tokens, toxicity, warc)
from cityzones.session import checkpoint_root

RNG = np.random.default_rng(7)
VOCABULARY = ["alpha", "béta", "Gamma", "delta,", "of", "the", "and", "a", "straße", "ñu", "42", "omega."]


def sentence(n):
    return " ".join(RNG.choice(VOCABULARY, n))


PASSAGE = " ".join(f"{w}{i}" for i, w in enumerate(VOCABULARY * 3))
TEXTS = [sentence(60), PASSAGE + " tail one", "head two " + PASSAGE, None, "", " \t\n", sentence(3000), "one two",
         sentence(30) + "\n" + PASSAGE + "\nx", PASSAGE + " tail one", PASSAGE.replace("of4", "off"), "one  two"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, removed int")


def collected(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_tokens_equal_the_library():
    column = tokens.pa.array([t or "" for t in TEXTS] + ["  two  spaces ", "a<|endoftext|>b c", "it's x  \n y"])
    _, data, bounds = next(tokens.hashing.slices(column))
    ids, at = tokens.ColumnTokenizer(tokens.default_vocabulary()).encode(data, bounds)
    library = Tokenizer.from_file(tokens.default_vocabulary())
    for i, text in enumerate(column.to_pylist()):
        assert ids[at[i]:at[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [
    "a" + " " * 5000 + "b", " " * 3000, "x" + "\n" * 4000, "1 " + "\t " * 2000 + "\n!", "é" + "\u00a0" * 1500 + "\n" * 1500 + "é",
    " " * 2000 + "<|endoftext|>" + " " * 2000 + "<|endoftext"])
def test_long_white_space_equals_the_library(text):
    tokenizer, library = tokens.ColumnTokenizer(tokens.default_vocabulary()), Tokenizer.from_file(tokens.default_vocabulary())
    _, data, bounds = next(tokens.hashing.slices(tokens.pa.array([text])))
    assert tokenizer.encode(data, bounds)[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_white_space_beyond_the_look_ahead_is_encoded():
    tokenizer = tokens.ColumnTokenizer(tokens.default_vocabulary())
    for text in (" " * 1_500_000, "a" + "\n" * 1_000_000 + "b"):
        _, data, bounds = next(tokens.hashing.slices(tokens.pa.array([text]), 10**7))
        ids, _ = tokenizer.encode(data, bounds)
        assert tokenizer.encoding.decode(ids.tolist()) == text


def test_pieces_hold_the_tokens_of_their_documents(docs):
    library, found, ends = Tokenizer.from_file(tokens.default_vocabulary()), {}, Counter()
    for r in packing.pack(docs, length=256, windows=4).collect():
        found.setdefault(r["doc_id"], []).append((r["start"], np.frombuffer(r["ids"], np.uint32).tolist()))
        ends[r["sequence_id"]] += r["length"]
    for i, text in enumerate(TEXTS):
        assert [x for _, ids in sorted(found[i]) for x in ids] == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [start for start, _ in sorted(found[i])] == np.cumsum([0, *(len(ids) for _, ids in sorted(found[i]))])[:-1].tolist()
    # Sequences are padded unless their length is a power of two, so little is padded here.
    padding = sum(256 - n for n in ends.values() if n & (n - 1))
    assert padding < 0.1 * sum(ends.values())


def test_packing_is_gapless_and_complete(docs):
    rows = packing.pack(docs, length=256, windows=4).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"], r["doc_tokens"]))
    for own in sequences.values():
        ends = 0
        for offset, length in sorted(own):
            assert offset == ends
            ends += length
        assert ends <= 256
    assert set(pieces) == set(range(len(TEXTS)))
    for own in pieces.values():
        assert sum(p[1] for p in own) == own[0][2]
    assert packing.pack(docs.limit(0)).count() == 0


def test_repeated_passages(docs):
    for block in (2, 2048):
        found = collected(repeated_passages.remove_repeats(docs, 100, block))
        seen = set()
        for i, text in enumerate(TEXTS):
            data = (text or "").encode()
            gone = np.zeros(len(data), bool)
            for at in range(len(data) - 99):
                if data[at:at + 100] in seen:
                    gone[at:at + 100] = True
                seen.add(data[at:at + 100])
            assert found[i]["kept"] == bytes(np.frombuffer(data, np.uint8)[~gone])


def test_repeated_passages_with_odd_ids(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (2, "x" + PASSAGE), (None, PASSAGE), (3, PASSAGE), (3, "other"), (0, "short")]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], bytes(r["kept"])) for r in found) == Counter(
        (i, b"x" if i == 2 else t.encode()) for i, t in rows)


def test_nested_repeats_list_each_occurrence_once():
    text = "".join(chr(97 + i) for i in RNG.integers(0, 26, 300)).encode()
    texts = [text[:100 + i] + bytes([48 + i % 10, 65 + i]) for i in range(50)]
    index = repeated_passages.SuffixArray(texts, 100)
    gone, _ = index.repeats(100, np.lexsort((index.offset, index.text)).argsort())
    assert len(gone) == len(set(gone)) and {int(index.text[g]) for g in gone} == set(range(1, 50))


def test_exact_duplicates_check_full_texts(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    weak = lambda text: (exact_duplicates.F.length(text) % 2).cast("string").cast("binary")
    for k, digest in enumerate((exact_duplicates.sha256, weak)):
        exact_duplicates.update_state(spark, f"{scratch}/documents.parquet", f"{scratch}/state{k}", digest)
        found = collected(exact_duplicates.mark_duplicates(docs, exact_duplicates.read_state(spark, f"{scratch}/state{k}"), digest))
        plain = [re.sub(r"[ \t-\r]+", " ", t or "") for t in TEXTS]
        for i, text in enumerate(plain):
            assert (found[i]["keep_id"], found[i]["group_size"]) == (plain.index(text), plain.count(text))


def test_line_duplicates(spark):
    lines = ["a b c d e f", "a b X d e f", "a b c d e f g", "b c d e f g", "q r s t u v", "a b", "a b", "a b c d e f"]
    rows = [(1, "\n".join(lines)), (2, "q r s t v"), (3, None), (4, "")]
    found = {r[0]: r[1] for r in line_duplicates.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [1, 2, 3, 6, 7], 2: [0]}


def test_short_lines_go_as_exact_repeats_only(spark):
    rows = [(1, "All rights reserved.\n\n没有空格的一行文字\n \na b c"), (2, "没有空格的一行文字\n\n \nAll rights reserved.\na b d")]
    found = line_duplicates.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(2, [0, 3])]


def test_line_duplicates_with_a_repeated_row(spark):
    rows = [(1, "a b c d e f")] * 2 + [(2, "a b X d e f")]
    found = line_duplicates.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(2, [0])]


def test_line_duplicates_keep_only_the_tables_of_their_result(spark):
    folder = f"{checkpoint_root(spark).removeprefix('file:')}/cityzones"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    found = line_duplicates.repeated_lines(spark.createDataFrame([(1, "a b c d e f\na b X d e f")], "doc_id long, text string"))
    assert {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before} == {"line-hashes", "repeated"}
    assert [tuple(r) for r in found.collect()] == [(1, [1])]


def one_word_apart(a, b):
    a, b = sorted((a.split(), b.split()), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_line_duplicates_equal_a_full_comparison(spark):
    words = [sentence(n).split() for n in RNG.integers(2, 9, 40)]
    lines = [" ".join(w) for w in words]
    for w in words * 3:
        at = int(RNG.integers(len(w)))
        lines.append(" ".join(w[:at] + [["new"], [], ["new", w[at]], [w[at]]][RNG.integers(4)] + w[at + 1:]))
    lines = [lines[i] for i in RNG.permutation(len(lines))]
    docs = [(i, "\n".join(lines[10 * i:10 * i + 10])) for i in range(len(lines) // 10)]
    found = {(r["doc_id"], i) for r in line_duplicates.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
             for i in r["removed"]}
    for k, line in enumerate(lines):
        alike = any(line == other or min(len(line.split()), len(other.split())) >= 5 and one_word_apart(line, other)
                    for other in lines[:k] if line)
        assert ((k // 10, k % 10) in found) == alike, line


def test_long_texts_and_clashing_columns_lose_their_repeated_lines(spark):
    long = "\n".join(["same line here again now"] * 200_000 + ["last"])
    rows = [(1, "x", long, 5), (2, "y", "last\n\nnew", 6), (2, "y", "last\n\nnew", 6), (None, "z", "last", 7), (3, "q", None, 8)]
    left = line_duplicates.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, removed string, text string, of int"))
    assert left.columns == ["doc_id", "removed", "text", "of"]
    assert {(r["doc_id"], r["removed"], r["text"], r["of"]) for r in left.collect()} == {
        (1, "x", "same line here again now", 5), (2, "y", "\nnew", 6), (None, "z", "last", 7), (3, "q", None, 8)}


def test_benchmark_spans_are_cut(spark, docs):
    items = spark.createDataFrame([(1, " ".join(PASSAGE.split()[5:20])), (2, None), (3, "one TWO")], "item_id long, text string")
    found = collected(decontamination.find_benchmark(docs, items))
    assert found[1]["items"] == ["1"] and found[1]["n_hit"] >= 15
    assert found[7]["items"] == ["3"] and found[3]["n_hit"] == 0
    left = collected(decontamination.remove_benchmark(docs, items))
    assert left[7]["text"] == "" and left[0]["text"] == TEXTS[0] and "alpha12" not in left[1]["text"]


def test_benchmark_items_without_an_id_are_cut(spark, docs):
    items = spark.createDataFrame([(None, "one two")], "item_id long, text string")
    found = collected(decontamination.find_benchmark(docs, items))[7]
    assert (found["n_hit"], found["items"]) == (2, [])
    assert collected(decontamination.remove_benchmark(docs, items))[7]["text"] == ""


def test_near_duplicates(docs):
    found = collected(near_duplicates.near_duplicates(docs))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
            for w in ((t or "").lower().split() for t in TEXTS)]
    component = list(range(len(sets)))
    for i, own in enumerate(sets):
        assert found[i]["n_shingles"] == len(own)
        for j, other in enumerate(sets[:i]):
            if own and 100 * len(own & other) >= 80 * len(own | other):
                component = [component[j] if c == component[i] else c for c in component]
    for i, c in enumerate(component):
        assert found[i]["component_id"] == component.index(c)


def test_comparisons_grow_with_a_cluster_not_with_its_square(monkeypatch):
    def sorts(n):
        sets = [np.sort(np.concatenate([np.delete(np.arange(300), i % 300), [300 + i]])).astype(np.uint64) * np.uint64(2**33) for i in range(n)]
        minhashes = near_duplicates.signatures(np.concatenate(sets), np.arange(n + 1) * 300)
        calls = []
        monkeypatch.setattr(near_duplicates.np, "argsort", lambda *a, real=np.argsort, **k: calls.append(1) or real(*a, **k))
        assert len(near_duplicates.link_members(minhashes, sets, 0, None, 80, near_duplicates.least_matches(0.8, 1e-5))) == n - 1
        monkeypatch.undo()
        return len(calls)
    assert sorts(200) < 10


def test_near_duplicates_are_found_from_80_percent(spark):
    words = [f"w{i}" for i in range(100)]
    changed = ["new" if i in (30, 60) else w for i, w in enumerate(words)]  # 86 of 106 shingles are shared
    pair = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [collected(near_duplicates.near_duplicates(pair))[i]["kept"] for i in (1, 2)] == [True, False]
    assert collected(near_duplicates.near_duplicates(pair, percent=85))[2]["kept"]


def test_documents_without_an_id_stay_among_near_duplicates(spark):
    rows = [(None, "one two"), (1, PASSAGE), (2, PASSAGE), (None, PASSAGE)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, left.collect())) == Counter([rows[0], rows[1], rows[3]])


def test_language_model_counts_and_beats_the_base(docs):
    found = collected(language_model.score_documents(docs, docs["doc_id"] % 3 != 0))
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [re.findall(r"[^ \t-\r]+", (t or "").translate(fold)) + [None] for t in TEXTS]
    seen = Counter(w for i, own in enumerate(words) if i % 3 for w in own)
    for i, own in enumerate(words):
        assert found[i]["n_tokens"] == len(own) and found[i]["n_known"] == sum(w in seen for w in own)
        assert found[i]["train_tokens"] == sum(seen.values()) and found[i]["score"] <= 0
    assert found[6]["score"] > found[6]["base_score"]


def test_language_model_tells_all_previous_words_apart(spark):
    # Each of 2000 words is always followed by one of its own, so only the first word is a surprise.
    rows = [(i, f"a{i % 2000} b{i % 2000}") for i in range(10_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = [r["score"] for r in language_model.score_documents(docs, docs["doc_id"] >= 0).collect()]
    assert len(scores) == 10_000 and np.mean(scores) > -np.log10(2000) - 0.3


def test_language_model_probabilities_add_up_to_one(spark):
    # Texts of one and two words over all known words and one unseen word give every probability but
    # those of ending, which follow if the outcomes after each word add up to one. What may stand
    # first is then left as a check of its own.
    words = ["alpha", "of", "the", "new"]
    asked = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    learned = ["alpha of the", "the alpha", "of of the the alpha", "", "alpha"] * 7
    docs = spark.createDataFrame(list(enumerate(asked + learned)), "doc_id long, text string")
    found = collected(language_model.score_documents(docs, docs["doc_id"] >= len(asked)))
    empty, *chance = (10 ** found[i]["score"] for i in range(len(asked)))
    one, two = np.array(chance[:4]), np.array(chance[4:]).reshape(4, 4)
    no_end = np.linalg.solve(np.eye(4) - two / one[:, None], np.ones(4))
    assert np.all(no_end > 1) and abs(empty + one @ no_end - 1) < 1e-4


def test_tables_of_a_workspace_go_when_replaced(spark):
    work = tables.Workspace(spark)
    first = work.store("numbers", spark.range(5).repartition(3, "id")).inputFiles()[0].removeprefix("file:")
    second = work.store("numbers", spark.range(7).repartition(3, "id"), spark.range(2))
    assert not os.path.exists(first) and second.count() == 9
    work.drop("numbers")
    work.drop("never written")
    assert not os.path.exists(second.inputFiles()[0].removeprefix("file:"))


def test_benchmark_hits_equal_brute_force(spark, tmp_path):
    rng = np.random.default_rng(3)
    text = lambda n: " ".join(rng.choice(["Ab", "c1", "é", "d,e", "F", "-", "gh"], n))
    items = [text(int(n)) for n in rng.integers(1, 40, 60)] + ["", None, "?!", "only three words"]
    texts = [text(int(n)) for n in rng.integers(0, 60, 80)] + [None, "", "Only THREE words only three words"]
    for i in range(0, 60, 4):
        texts[i] = f"{texts[i]} {items[i]}\n{texts[i + 1]}"
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(f"i{i}", t) for i, t in enumerate(items)], "item_id string, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    found = collected(decontamination.benchmark_hits(spark, str(tmp_path)))
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(fold))
    windows = {}
    for i, item in enumerate(items):
        own = words(item)
        for at in range(max(len(own) - 9, 1) if own else 0):
            windows.setdefault(tuple(own[at:at + 10]), set()).add(f"i{i}")
    for i, t in enumerate(texts):
        own, hit, ids = words(t), set(), set()
        for at in range(len(own)):
            for n in range(1, 11):
                if len(own) >= at + n and (names := windows.get(tuple(own[at:at + n]))):
                    hit.update(range(at, at + n))
                    ids |= names
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["n_items"], found[i]["items_sha256"]) \
            == (len(own), len(hit), len(ids), digest), t


def test_archives_round_trip(spark):
    pages = [(5, "http://x/a b\r\n", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u", None), (7, "u", ""), (8, "v", "z" * 99_999)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r["record_id"]: r for r in warc.read_archives(archives).collect()}
    assert found["urn:page:5"]["refers_to"] == "urn:page:2" and found["urn:page:5"]["payload_bytes"] == 9
    assert found["urn:page:9"]["refers_to"] == "urn:page:7"
    assert bytes(found["urn:page:8"]["payload"]) == b"z" * 99_999
    content = bytes(archives.first()["content"])
    with pytest.raises(ValueError):
        list(map(warc.parse, warc.frames(content[:-5])))


def test_classifiers_on_held_out_rows(spark):
    # Made-up documents: junk is full of symbols, and toxic ones hold a made-up bad word.
    rows = [(i, " ".join(f"{w}{'#$%'[i % 3] * (i % 4 == 0)}" for w in sentence(40).split()) + " badword" * (i % 5 == 0))
            for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    good = collected(quality.score_quality(docs, labels.withColumnRenamed("quality", "good")))
    toxic = collected(toxicity.score_toxicity(docs, toxicity.label_marks(labels), ["junk", "toxic"]))
    held = range(300, 400)
    assert np.mean([(good[i]["score"] >= 0.5) == (i % 4 != 0) for i in held]) > 0.95
    assert np.mean([(toxic[i]["probabilities"][1] >= 0.5) == (i % 5 == 0) for i in held]) > 0.95
    assert 0 <= good[400]["score"] == good[401]["score"] <= 1


def test_toxicity_keeps_the_rows_as_they_are(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(TEXTS))], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels, ["toxic"])
    assert scored.columns == [*docs.columns, "probabilities"]
    assert sorted(map(tuple, scored.drop("probabilities").collect())) == sorted(map(tuple, docs.collect()))
