"""Find benchmark passages in training documents with an FM-index per shard of documents.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. A phrase is
``window`` consecutive words of a benchmark item, or the whole of a shorter item. Every task
indexes shard after shard of its documents: the Burrows-Wheeler transform of their words as a
wavelet matrix, and each eighth text position of the suffix array. All phrases are searched
backwards at once, and occurrences are located by walking to the next sampled position.

Only runs of words that occur in the benchmark can hold a phrase, so only those are indexed.
Null and empty texts have no words and are clean; an item without words matches nothing. An item
without an id is searched for like any other, but is not among the items reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.llm import hashing, tables
from cityzones.llm.workers import Step, frugal

SAMPLED = 8
SHARD_BYTES = hashing.SLICE_BYTES
ITEM_BLOCK_BYTES = 16_000_000


class WaveletMatrix:
    """Rank of any symbol in any prefix of a sequence, from one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.ones, self.zeros = [], []
        for bit in reversed(range(bits)):
            on = (symbols >> bit) & 1 == 1
            self.ones.append(np.concatenate([[0], np.cumsum(on)]))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[~on], symbols[on]])

    def rank(self, symbols: np.ndarray, upto: np.ndarray) -> np.ndarray:
        low = np.zeros(len(symbols), np.int64)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            on = (symbols >> (len(self.ones) - 1 - level)) & 1 == 1
            low = np.where(on, zeros + ones[low], low - ones[low])
            upto = np.where(on, zeros + ones[upto], upto - ones[upto])
        return upto - low


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Prefix doubling: each round sorts by twice as many symbols."""
    n, step = len(symbols), 1
    order = np.argsort(symbols, kind="stable")
    rank = np.searchsorted(symbols[order], symbols)
    while step < n:
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.searchsorted(key[order], key)
        if (np.diff(key[order]) > 0).all():
            break
        step *= 2
    return order


class FMIndex:
    """Counts and finds phrases in a sequence of non-negative symbols below ``2 ** bits - 1``."""

    def __init__(self, symbols: np.ndarray, bits: int):
        text = np.append(symbols + 1, 0)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.before = np.searchsorted(text[order], np.arange((1 << bits) + 1))
        self.tree = WaveletMatrix(self.last, bits)
        self.size = len(text)
        self.place = np.where(order % SAMPLED == 0, order, -1)

    def _step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.before[symbols] + self.tree.rank(symbols, rows)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each row of ``phrases``."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        alive = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[alive, column] + 1
            low[alive], high[alive] = self._step(symbols, low[alive]), self._step(symbols, high[alive])
            alive = alive[high[alive] > low[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes."""
        out = np.zeros(len(rows), np.int64)
        walking, steps = np.arange(len(rows)), 0
        while len(walking):
            found = self.place[rows] >= 0
            out[walking[found]] = self.place[rows[found]] + steps
            walking, rows, steps = walking[~found], rows[~found], steps + 1
            rows = self._step(self.last[rows], rows)
        return out


class Phrases:
    """The benchmark's distinct phrases by length, over a vocabulary of word hashes."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        column = pa.array([text for _, text in items], pa.large_string())
        self.names = [name for name, _ in items]
        found = list(hashing.slices(column, 1 << 40))
        words, at, _, _ = hashing.hash_words(found[0][1], found[0][2], hashing.ALPHANUMERIC) if found else \
            (np.zeros(0, np.uint64), np.zeros(1, int), 0, 0)
        self.vocabulary, symbols = np.unique(words, return_inverse=True)
        self.bits = int(len(self.vocabulary) + 2).bit_length()
        rows: dict[int, list[np.ndarray]] = {}
        owners: dict[int, list[int]] = {}
        for item, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            n = min(window, b - a)
            for start in range(a, b - n + 1) if n else ():
                rows.setdefault(n, []).append(symbols[start:start + n])
                owners.setdefault(n, []).append(item)
        self.by_length = {n: (np.array(r) + 1, np.array(owners[n])) for n, r in rows.items()}
        self.shortest = min(self.by_length, default=window)

    def find(self, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, number of words and item of every occurrence in rows bounded by ``at``."""
        none = np.zeros(0, np.int64)
        if not len(self.vocabulary) or not len(words):
            return none, none, none
        symbol = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[symbol] == words
        # Runs of known words that end where documents end; the shorter ones can hold no phrase.
        starts = known.copy()
        starts[1:] &= ~known[:-1]
        firsts = at[:-1][np.diff(at) > 0]
        starts[firsts] |= known[firsts]
        starts = np.flatnonzero(starts)
        breaks = np.union1d(np.flatnonzero(~known), at)
        lengths = breaks[np.searchsorted(breaks, starts, "right")] - starts
        starts, lengths = starts[lengths >= self.shortest], lengths[lengths >= self.shortest]
        if not len(starts):
            return none, none, none
        # Symbol 0 stands between runs.
        source = hashing.ranges(starts, lengths + 1)
        text = np.where(source == np.repeat(starts + lengths, lengths + 1), 0, symbol[np.minimum(source, len(words) - 1)] + 1)
        index = FMIndex(text, self.bits)
        found = []
        for n, (phrases, owners) in self.by_length.items():
            low, high = index.search(phrases)
            places = source[index.locate(hashing.ranges(low, high - low))]
            found.append((places, np.full(len(places), n), np.repeat(owners, high - low)))
        return tuple(np.concatenate(x) for x in zip(*found))


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open spans, as maximal runs."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(order) else ends
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > ends[:-1]
    return starts[new], ends[np.append(new[1:], True)] if len(starts) else ends


def _mark(phrases):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought = Phrases(*phrases.value)
        names = np.array([*sought.names, None], object)[:-1]
        for batch in batches:
            for row, data, bounds in hashing.slices(batch["text"], SHARD_BYTES):
                words, at, first, end = hashing.hash_words(data, bounds, hashing.ALPHANUMERIC)
                places, lengths, items = sought.find(words, at)
                n = len(bounds) - 1
                own = batch.slice(row, n)
                hits, found = own["hits"].to_pylist(), own["items"].to_pylist()
                rows = np.searchsorted(at, places, "right") - 1
                order = np.argsort(rows, kind="stable")
                edges = np.searchsorted(rows[order], np.arange(n + 1))
                for i in np.unique(rows).tolist():
                    here = order[edges[i]:edges[i + 1]]
                    earlier = np.array(hits[i], np.int64).reshape(-1, 2)
                    hits[i] = np.column_stack(merged_spans(
                        np.r_[earlier[:, 0], places[here] - at[i]],
                        np.r_[earlier[:, 1], places[here] + lengths[here] - at[i]])).ravel()
                    found[i] = found[i] + [name for name in names[np.unique(items[here])] if name is not None]
                spans = [np.column_stack([first[at[i] + h[::2]], end[at[i] + h[1::2] - 1]]).ravel() - bounds[i]
                         if len(h) else h for i, h in enumerate(map(np.asarray, hits))]
                new = {"n_words": pa.array(np.diff(at), pa.int64()), "hits": pa.array(hits, pa.list_(pa.int64())),
                       "items": pa.array(found, pa.list_(pa.string())), "spans": pa.array(spans, pa.list_(pa.int64()))}
                yield pa.record_batch({name: new.get(name, own[name]) for name in own.schema.names})
    return run


def _marked(docs: DataFrame, benchmark: DataFrame, window: int, *then: Step) -> DataFrame:
    """All columns but the text as ``row``, the text, and what the benchmark hits in it.

    The benchmark is searched in blocks of bounded size, each adding to the marks of the last.
    The steps ``then`` follow the last block in the same Python workers."""
    context = docs.sparkSession.sparkContext
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BLOCK_BYTES + 1
    none = F.array().cast("array<long>")
    marked = docs.select(F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"),
                         F.coalesce("text", F.lit("")).alias("text"), F.lit(0).cast("long").alias("n_words"),
                         none.alias("hits"), F.array().cast("array<string>").alias("items"), none.alias("spans"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        mark = _mark(context.broadcast(([tuple(r) for r in own], window)))
        marked = marked.mapInArrow(frugal(mark, *(then if block == blocks - 1 else ())), marked.schema)
    return marked


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """What the benchmark hits in each document: doc_id, n_words, n_hit, items, spans.

    ``n_hit`` counts the words inside any phrase. ``items`` are the ids, as text, of the items
    with phrases in the document. ``spans`` holds the first byte of each merged run of hit
    words and the byte after it, one pair after the other."""
    ends = F.filter("hits", lambda x, i: i % 2 == 1)
    starts = F.filter("hits", lambda x, i: i % 2 == 0)
    hit = F.aggregate(F.zip_with(ends, starts, lambda b, a: b - a), F.lit(0).cast("long"), lambda x, y: x + y)
    return _marked(docs, benchmark, window).select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"), "spans")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans = batch["text"].to_pylist(), batch["spans"].to_pylist()
        for i, own in enumerate(spans):
            if own:
                data = texts[i].encode()
                kept = zip([0, *own[1::2]], [*own[::2], len(data)])
                texts[i] = b"".join(data[a:b] for a, b in kept).decode()
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch["text"].type))


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with the hit words cut out of the texts; rows without a hit stay as they are,
    but for null texts, which become empty."""
    return _marked(docs, benchmark, window, _cut).select(
        *(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark hits of every row of ``documents``, with a digest of the items found."""
    found = find_benchmark(tables.read_table(spark, data_dir, "documents"),
                           tables.read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
