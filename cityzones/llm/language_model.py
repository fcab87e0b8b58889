"""Log-probabilities of documents under a hierarchical Pitman-Yor language model.

Every context is a restaurant whose customers are the words that followed it in the training
texts, and whose tables are customers of one parent restaurant shared by all. A context is the
word before, so there are as many restaurants as known words. Gibbs sampling seats the customers
of each dish anew, round by round, and predictive probabilities are averaged over the rounds.

All counts come from all training texts, and the tables grow with them. Words are spread over
tasks by hash, each task holding all contexts of its words. The customers and tables of a context
are summed over tasks between rounds: every task sends its part to the range of hashes that the
context belongs to, and gets the totals of its own contexts back. A round is seated from the totals of the
one before and a fixed seed, so it can be seated again where its probabilities are needed. Texts are grouped in chunks that ask for each of
their distinct words once, and get its probabilities back.

Words are separated by ASCII white space, with A-Z in lower case. A text ends with an end token,
which is all there is to a null or empty text. All words never seen in training count as one
further outcome, so probabilities add up to one over the known words and that outcome.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.llm import hashing, tables
from cityzones.llm.groups import bounds_of_keys, runs_of_keys
from cityzones.llm.workers import frugal, frugal_pairs

CHUNK_ROWS = 2048  # texts that are hashed at a time
BUCKET_ROWS = 4096  # texts for which there is one more range of words
CONCENTRATION = 1.0
ROUNDS = 3
PASSES = 3  # in which all words are worked through, so that a third of them is shuffled at a time
SWEEPS = 2
END = np.uint64(0x5EED_0F_7E87)


def _binary(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _small(counts: np.ndarray) -> bytes:
    """Counts as integers of the smallest size that holds them all, after one byte with that size."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return bytes([kind.itemsize]) + counts.astype(kind).tobytes()


def _counts(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, f"u{x[0]}", offset=1) for x in column.to_pylist()] or [np.zeros(0)]).astype(np.int64)


def _packed(hashes: np.ndarray) -> bytes:
    """Hashes as five bytes each, which is all that is kept of a context."""
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    hashes = np.zeros((sum(map(len, parts := column.to_pylist())) // 5, 8), np.uint8)
    hashes[:, 3:] = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, 5)
    return hashes.view(np.uint64).ravel()


def _ranges(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The ranges that sorted hashes fall into, and where each begins and ends."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    edges = bounds_of_keys(bucket)
    return bucket[edges[:-1]].astype(np.int64), edges


class ChunkWords:
    """The distinct words of some texts, and the distinct contexts that each of them has."""

    def __init__(self, column: pa.ChunkedArray):
        tokens, lengths = [], []
        for _, data, bounds in hashing.slices(column):
            words, at, _, _ = hashing.hash_words(data, bounds)
            tokens.append(np.insert(words, at[1:], END))
            lengths.append(np.diff(at) + 1)
        tokens = np.concatenate(tokens) if tokens else np.zeros(0, np.uint64)
        self.bounds = np.concatenate([[0], *map(np.array, lengths)]).cumsum()
        self.words, self.which = np.unique(tokens, return_inverse=True)
        # Texts end with the end token, so the last token is what stands before the first.
        self.pairs, self.pair = np.unique(self.which * len(self.words) + np.roll(self.which, 1), return_inverse=True)

    def requests(self, trained: np.ndarray, buckets: int) -> Iterator[dict]:
        """One row per range of word hashes: words, training counts, and the same for their contexts."""
        weight = np.repeat(trained, np.diff(self.bounds)).astype(float)
        counts = np.bincount(self.which, weight, len(self.words)).astype(np.int64)
        pair_counts = np.bincount(self.pair, weight, len(self.pairs)).astype(np.int64)
        of_pair, context = self.pairs // len(self.words), self.words[self.pairs % len(self.words)]
        bucket, edges = _ranges(self.words, buckets)
        pair_edges = np.searchsorted(of_pair, edges)
        for own, a, b, c, d in zip(bucket.tolist(), edges[:-1], edges[1:], pair_edges[:-1], pair_edges[1:]):
            yield {"bucket": own, "words": _binary(self.words[a:b]), "counts": _small(counts[a:b]),
                   "contexts": _small(np.bincount(of_pair[c:d] - a, minlength=b - a)),
                   "context": _packed(context[c:d]), "context_counts": _small(pair_counts[c:d])}


COUNTS = "bucket long, words binary, counts binary, contexts binary, context binary, context_counts binary"


def _request(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of_keys(batches, "chunk"):
            chunks = table["chunk"].to_numpy()
            edges = bounds_of_keys(chunks)
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                own = table.slice(a, b - a)
                trained = own["trained"].to_numpy().astype(bool)
                rows = [{"chunk": int(chunks[a]), **row} for row in ChunkWords(own["text"]).requests(trained, buckets)]
                yield from pa.Table.from_pylist(rows).to_batches()
    return run


class Restaurants:
    """Training counts of a range of words: per word, and per word and context."""

    def __init__(self, table: pa.Table):
        words = _joined(table["words"], np.uint64)
        self.words, self.which = np.unique(words, return_inverse=True)
        self.counts = np.bincount(self.which, _counts(table["counts"]), len(self.words))
        owner = np.repeat(self.which, _counts(table["contexts"]))
        self.contexts, context = np.unique(_unpacked(table["context"]), return_inverse=True)
        self.asked, self.place = np.unique(owner * len(self.contexts) + context, return_inverse=True)
        self.asked_customers = np.bincount(self.place, _counts(table["context_counts"]), len(self.asked))
        self.served = np.flatnonzero(self.asked_customers)
        self.customers = self.asked_customers[self.served]
        self.word, self.context = np.divmod(self.asked[self.served], len(self.contexts))
        self.tables = np.ones(len(self.served))

    def merged(self) -> dict:
        """All words and their contexts, in the form of one request."""
        word, context = np.divmod(self.asked, len(self.contexts))
        return {"words": _binary(self.words), "counts": _small(self.counts),
                "contexts": _small(np.bincount(word, minlength=len(self.words))),
                "context": _packed(self.contexts[context]),
                "context_counts": _small(self.asked_customers)}

    def hear(self, totals: pa.Table, number: int) -> None:
        """Take in the customers and tables that each context had in all tasks after a round."""
        totals = totals.filter(pc.equal(totals["round"], number)).sort_by("range")
        self.all_customers, self.all_tables = (_counts(totals[name]) for name in ("customers", "tables"))

    def parent(self, shared: dict) -> np.ndarray:
        """The shared restaurant's probability of each word, with one table for each known word."""
        dishes = np.bincount(self.word, self.tables, len(self.words))
        return np.maximum(dishes - shared["parent_discount"], 0) / (CONCENTRATION + shared["tables"])

    def seat(self, shared: dict, totals: pa.Table, number: int, bucket: int) -> None:
        """Seat the customers of every dish anew for a round, given the tables of all others before it."""
        self.hear(totals, number - 1)
        self.tables, rng = np.ones(len(self.served)), np.random.default_rng([number, bucket])
        for _ in range(SWEEPS):
            new = (CONCENTRATION + shared["discount"] * self.all_tables[self.context]) * self.parent(shared)[self.word]
            self.tables = seated(self.customers, new, shared["discount"], rng)


def seated(customers: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables after one dish's customers came in; ``new`` is the weight of opening another.

    The first 64 customers are drawn one by one, later ones in blocks that grow with the count."""
    tables_, seated_ = np.ones(len(customers)), 1
    going = np.flatnonzero(customers > 1)
    while len(going):
        block = np.minimum(max(1, seated_ // 16 if seated_ >= 64 else 1), customers[going] - seated_)
        chance = new[going] / (new[going] + seated_ - discount * tables_[going])
        tables_[going] += rng.binomial(block.astype(np.int64), np.minimum(chance, 1))
        seated_ += max(1, seated_ // 16 if seated_ >= 64 else 1)
        going = going[customers[going] > seated_]
    return tables_


# Places of the figures that are summed over all tasks.
TOKENS, KNOWN, TABLES, PAIRS_ONCE, PAIRS_TWICE, WORDS_ONCE, WORDS_TWICE = range(7)
PARTS = "round long, range long, bucket long, context binary, customers binary, tables binary, figures array<double>"
TOTALS = "round long, bucket long, range long, customers binary, tables binary"


def _of_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    for table in runs_of_keys(batches, "bucket"):
        buckets = table["bucket"].to_numpy()
        edges = bounds_of_keys(buckets)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield int(buckets[a]), table.slice(a, b - a)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket, table in _of_buckets(batches):
        yield from pa.Table.from_pylist([{"bucket": bucket, **Restaurants(table).merged()}]).to_batches()


def _seat(shared: dict | None, number: int, buckets: int):
    """The customers and tables that a range of words has in each context, by range of contexts."""
    def run(table: pa.Table, totals: pa.Table | None) -> pa.Table:
        own, bucket = Restaurants(table), table["bucket"][0].as_py()
        if shared:
            own.seat(shared, totals, number, bucket)
        customers, tables_ = (np.bincount(own.context, x, len(own.contexts)).astype(np.int64)
                              for x in (own.customers, own.tables))
        contexts = np.bincount(own.word, minlength=len(own.words))
        figures = [own.counts.sum(), (own.counts > 0).sum(), own.tables.sum(), (own.customers == 1).sum(),
                   (own.customers == 2).sum(), (contexts == 1).sum(), (contexts == 2).sum()]
        ranges, edges = _ranges(own.contexts, buckets)
        cut = lambda values, form=_small: pa.array([form(values[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary())
        return pa.table({"round": np.full(len(ranges), number), "range": ranges, "bucket": np.full(len(ranges), bucket), "context": cut(own.contexts, _packed),
                         "customers": cut(customers), "tables": cut(tables_),
                         "figures": pa.array([list(map(float, figures))] + [None] * (len(ranges) - 1), pa.list_(pa.float64()))})
    return run


def _add(table: pa.Table) -> pa.Table:
    """Totals of a range of contexts, for every task in the order of its own contexts."""
    contexts, which = np.unique(_unpacked(table["context"]), return_inverse=True)
    edges = np.cumsum([0] + [len(x) // 5 for x in table["context"].to_pylist()])
    sums = {}
    for name in ("customers", "tables"):
        total = np.bincount(which, _counts(table[name]), len(contexts)).astype(np.int64)[which]
        sums[name] = pa.array([_small(total[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary())
    return pa.table({"round": table["round"], "bucket": table["bucket"], "range": table["range"], **sums})


def _shared(parts: DataFrame) -> dict:
    """The figures that all tasks need to know."""
    sums = np.zeros(7)
    for place, value in parts.select(F.posexplode("figures")).groupBy("pos").agg(F.sum("col")).collect():
        sums[place] = value
    once = lambda a, b: min(0.95, max(0.05, sums[a] / max(sums[a] + 2 * sums[b], 1)))
    return {"tokens": int(sums[TOKENS]), "known": int(sums[KNOWN]), "tables": sums[TABLES],
            "discount": once(PAIRS_ONCE, PAIRS_TWICE), "parent_discount": once(WORDS_ONCE, WORDS_TWICE)}


def _answer(shared: list[dict]):
    """Probabilities of the words that texts ask for, averaged over all rounds after the first."""
    def run(table: pa.Table, totals: pa.Table) -> pa.Table:
        own, bucket = Restaurants(table), table["bucket"][0].as_py()
        word, context = np.divmod(own.asked, len(own.contexts))
        chance = np.zeros(len(own.asked))
        for number, now in enumerate(shared[1:], 1):
            own.seat(shared[number - 1], totals, number, bucket)
            own.hear(totals, number)
            total = CONCENTRATION + own.all_customers
            back_off = (CONCENTRATION + now["discount"] * own.all_tables) / total
            unseen = (CONCENTRATION + now["parent_discount"] * now["known"]) / (CONCENTRATION + now["tables"])
            chance += back_off[context] * np.where(own.counts > 0, own.parent(now), unseen)[word]
            chance[own.served] += (own.customers - now["discount"] * own.tables) / total[own.context]
        chance /= len(shared) - 1
        logs = np.log10(chance)[own.place].astype(np.float32)
        counts = own.counts[own.which].astype(np.int64)
        words = np.cumsum([0] + [len(x) // 8 for x in table["words"].to_pylist()])
        pairs = np.cumsum([0] + [len(x) // 5 for x in table["context"].to_pylist()])
        return pa.table({
            "chunk": table["chunk"], "bucket": table["bucket"],
            "counts": pa.array([_small(counts[a:b]) for a, b in zip(words[:-1], words[1:])], pa.binary()),
            "logs": pa.array([_binary(logs[a:b]) for a, b in zip(pairs[:-1], pairs[1:])], pa.binary())})
    return run


def _total(shared: dict):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        own, answers = ChunkWords(docs["text"]), answers.sort_by("bucket")
        counts, logs = _counts(answers["counts"]), _joined(answers["logs"], np.float32).astype(float)
        base = np.log10((counts + 1) / (shared["tokens"] + shared["known"] + 1))
        starts = own.bounds[:-1]
        add = lambda values: np.add.reduceat(values, starts) if len(starts) else values
        return pa.table({"doc_id": docs["doc_id"], "trained": docs["trained"], "n_tokens": np.diff(own.bounds),
                         "n_known": add((counts > 0)[own.which].astype(np.int64)),
                         "train_tokens": np.full(len(starts), shared["tokens"]),
                         "base_score": add(base[own.which]), "score": add(logs[own.pair])})
    return run


def score_documents(docs: DataFrame, trained: Column) -> DataFrame:
    """Score of every document after learning from those for which ``trained`` holds.

    Returns doc_id, trained, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (a unigram model with one added to each count) and score, both as log10."""
    rows = docs.count()
    chunks, buckets = rows // CHUNK_ROWS + 1, rows // BUCKET_ROWS + 1
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"))
    work = tables.Workspace(docs.sparkSession)
    requests = work.store("words", texts.repartition("chunk").sortWithinPartitions("chunk")
                          .mapInArrow(frugal(_request(buckets)), f"chunk long, {COUNTS}"))
    in_passes = lambda table: [table.where(F.col("bucket") % PASSES == number) for number in range(PASSES)]
    restaurants = work.store("restaurants", *(
        own.repartition("bucket").sortWithinPartitions("bucket", "chunk").mapInArrow(frugal(_merge), COUNTS)
        for own in in_passes(requests)))
    first = frugal_pairs(_seat(None, 0, buckets))
    seats = restaurants.groupBy("bucket").applyInArrow(lambda own: first(own, None), PARTS)
    shared, totals = [], []
    for number in range(ROUNDS):
        if number:
            seats = restaurants.groupBy("bucket").cogroup(totals[-1].groupBy("bucket")) \
                .applyInArrow(frugal_pairs(_seat(shared[-1], number, buckets)), PARTS)
        seats = work.store("seats", seats)
        shared.append(_shared(seats))
        totals.append(work.store(f"totals-{number}", seats.groupBy("range").applyInArrow(_add, TOTALS)))
    work.drop("restaurants")
    work.drop("seats")
    answers = work.store("answers", *(
        own.groupBy("bucket").cogroup(heard.groupBy("bucket")).applyInArrow(
            frugal_pairs(_answer(shared)), "chunk long, bucket long, counts binary, logs binary")
        for own, heard in zip(in_passes(requests), in_passes(reduce(DataFrame.union, totals)))))
    for name in ("words", *(f"totals-{number}" for number in range(ROUNDS))):
        work.drop(name)
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        frugal_pairs(_total(shared[-1])), "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, "
                                          "base_score double, score double")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every row of ``documents``; a seventh of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(tables.read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
