"""Near-duplicate documents: MinHash banding with sequential Bayesian verification.

Documents are sets of distinct five-word shingles. Two documents are linked when the Jaccard
similarity of their sets reaches ``percent`` / 100; linked documents form components, and the
smallest id of each component is kept.

1. Each text is sketched by ``BANDS * ROWS`` minhashes. Documents with equal sets count as one
   from here on, so a group of copies costs one row.
2. Documents that agree in a whole band share a bucket. Buckets with the same members are
   merged, and a pair is looked at only in the first band that it shares.
3. Inside a bucket, signatures are compared batch by batch. A pair is dropped once the
   posterior probability that its similarity reaches the threshold falls below ``miss``.
4. Surviving pairs that are not connected yet are verified on their full shingle sets. A
   bucket emits a spanning forest of its links, never all pairs. Large buckets are cut into
   blocks, and every pair of blocks is a task of its own.

Empty and null texts, or texts without a word, have no shingles and stay alone. A text of fewer
than five words is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.llm import hashing, tables
from cityzones.llm.groups import bounds_of_keys, runs_of_keys
from cityzones.llm.workers import frugal
from cityzones.operators.grid import connected_components

SHINGLE_WORDS = 5
BANDS = 30
ROWS = 5
BATCH = 25
BLOCK_MEMBERS = 2048

_RNG = np.random.default_rng(5)
_FACTORS = _RNG.integers(1, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of every text, sorted: first row, all hashes, the rows' bounds."""
    for row, data, bounds in hashing.slices(column):
        words, at, _, _ = hashing.hash_words(data, bounds)
        full = hashing.rolling(words, SHINGLE_WORDS)
        sets = []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                sets.append(np.unique(full[a:b - SHINGLE_WORDS + 1]))
            else:
                sets.append(hashing.rolling(words[a:b], b - a) if b > a else words[:0])
        yield row, np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of minhashes for every non-empty set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), BANDS * ROWS), np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    if len(starts):
        for k in range(BANDS * ROWS):
            out[:, k] = np.minimum.reduceat(values * _FACTORS[k] + _SHIFTS[k], starts)
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, shingles, bounds in shingle_sets(batch["text"]):
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            digest = np.zeros((len(sizes), 2), np.uint64)
            if len(filled):
                digest[filled, 0] = np.add.reduceat(shingles, bounds[:-1][filled])
                digest[filled, 1] = np.add.reduceat(hashing.mix(shingles), bounds[:-1][filled])
            minhashes = signatures(shingles, bounds)
            bands = np.zeros((len(filled), BANDS), np.uint64)
            for k in range(ROWS):
                bands = hashing.mix(bands + minhashes[:, k::ROWS])
            lengths = np.where(sizes > 0, BANDS, 0)
            yield pa.record_batch({
                "doc_id": batch["doc_id"].slice(row, len(sizes)),
                "n_shingles": pa.array(sizes.astype(np.int64)),
                "digest": pa.array([x.tobytes() for x in digest], pa.binary()),
                "bands": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()),
                                                  pa.array(bands.ravel().view(np.int64))),
            })


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, shingles, bounds in shingle_sets(batch["text"]):
            minhashes = signatures(shingles, bounds)
            yield pa.record_batch({
                "rep_id": batch["doc_id"].slice(row, len(bounds) - 1),
                "minhashes": pa.array([x.tobytes() for x in minhashes], pa.binary()),
                "shingles": pa.array([shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
            })


def least_matches(threshold: float, miss: float) -> list[int]:
    """For each further batch, the fewest equal minhashes with which a pair goes on.

    With a uniform prior the similarity's posterior after m matches in n is Beta(m+1, n-m+1)."""
    x = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(x) + (n - m) * np.log1p(-x)
            density = np.exp(log - log.max())
            if density[x >= threshold].sum() >= miss * density.sum():
                out.append(m)
                break
    return out


def link_members(minhashes: np.ndarray, sets: list[np.ndarray], band: int, first: np.ndarray | None,
                 percent: int, floors: list[int]) -> list[tuple[int, int]]:
    """Links that connect the members of one bucket as all its links would.

    ``first`` marks the members of the first of two blocks, whose pairs among themselves belong
    to another task; None compares all."""
    labels = np.arange(len(sets))
    waiting = np.ones(len(sets), bool)
    links = []
    while True:
        # Members that are connected need no comparison, so near copies cost a few rounds in all.
        _, of_waiting, count = np.unique(labels[waiting], return_inverse=True, return_counts=True)
        if len(count) < 2:
            return links
        i = int(np.flatnonzero(waiting)[np.argmax(of_waiting != count.argmax())])
        waiting[i] = False
        others = np.flatnonzero((labels != labels[i]) & (True if first is None else first != first[i]))
        matches = np.zeros(len(others), np.int32)
        for k, floor in enumerate(floors):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches += (minhashes[others, part] == minhashes[i, part]).sum(1, dtype=np.int32)
            going = matches >= floor
            others, matches = others[going], matches[going]
        if band and len(others):
            shared = minhashes[others, :band * ROWS] == minhashes[i, :band * ROWS]
            earlier = shared.reshape(len(others), band, ROWS).all(2).any(1)
            others, matches = others[~earlier], matches[~earlier]
        for j in others[np.argsort(-matches, kind="stable")].tolist():
            if labels[j] == labels[i]:
                continue
            both = np.concatenate([sets[i], sets[j]])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= percent * (len(both) - common):
                labels[labels == labels[j]] = labels[i]
                links.append((i, j))


def _links(percent: int, miss: float):
    floors = least_matches(percent / 100, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of_keys(batches, "task", 2000):
            table = table.combine_chunks()
            ids, bands = table["rep_id"].to_numpy(), table["band"].to_numpy()
            blocks, pairs = table["block"].to_numpy(), table["pair"].to_numpy()
            at = bounds_of_keys(table["task"].to_numpy())
            src, dst = [], []
            for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].slice(a, b - a).to_pylist()]
                minhashes = np.frombuffer(b"".join(table["minhashes"].slice(a, b - a).to_pylist()), np.uint32)
                low, high = divmod(int(pairs[a]), 1 << 20)
                first = None if low == high else blocks[a:b] == low
                for i, j in link_members(minhashes.reshape(b - a, -1), sets, int(bands[a]), first, percent, floors):
                    src.append(ids[a + i])
                    dst.append(ids[a + j])
            yield pa.record_batch({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})
    return run


def near_duplicates(docs: DataFrame, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """Component of every document: doc_id, n_shingles, component_id, kept.

    ``percent`` is the least similarity of linked documents, ``miss`` the accepted probability
    of dropping a pair that reaches it."""
    docs = tables.texts(docs)
    sketches = tables.stored(docs.mapInArrow(
        frugal(_sketches), "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    sets = tables.stored(sketches.where("n_shingles > 0").groupBy("digest")
                         .agg(F.min("doc_id").alias("rep_id"), F.any_value("bands").alias("bands")), "sets")
    in_bands = sets.select("rep_id", F.posexplode("bands").alias("band", "bucket"))
    buckets = in_bands.groupBy("band", "bucket").agg(
        F.count("*").alias("size"), F.min("rep_id").alias("least"),
        F.sum(F.xxhash64("rep_id").cast("decimal(20,0)")).alias("members")).where("size > 1")
    # Buckets with the same members hold the same pairs: the one of the first band stays.
    buckets = buckets.groupBy("size", "least", "members").agg(F.min(F.struct("band", "bucket")).alias("b")) \
        .select("b.*", F.ceil(F.col("size") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    places = tables.stored(in_bands.join(buckets, ["band", "bucket"]), "buckets")
    # These ids grow with the corpus, so they are never broadcast.
    sought = places.select(F.col("rep_id").alias("doc_id")).distinct().hint("merge")
    members = docs.join(sought, "doc_id", "left_semi") \
        .mapInArrow(frugal(_members), "rep_id long, minhashes binary, shingles binary")
    block = F.pmod(F.xxhash64("rep_id", F.lit(1)), F.col("blocks")).cast("long")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least("block", other.cast("long"))
                        * (1 << 20) + F.greatest("block", other.cast("long")))
    tasks = places.withColumn("block", block).withColumn("pair", F.explode(pairs)) \
        .withColumn("task", F.xxhash64("band", "bucket", "pair"))
    links = tasks.join(members, "rep_id").repartition("task").sortWithinPartitions("task", "rep_id") \
        .select("task", "band", "block", "pair", "rep_id", "minhashes", "shingles") \
        .mapInArrow(frugal(_links(percent, miss)), "src long, dst long")
    links = tables.stored(links, "links")
    joined = connected_components(links.select(F.col("src").alias("id")).union(links.select("dst")).distinct(), links)
    of_set = tables.stored(sets.join(joined, sets["rep_id"] == joined["id"], "left").select(
        "digest", F.coalesce("component", "rep_id").alias("component_id")), "components")
    return sketches.where("n_shingles > 0").join(of_set, "digest").select("doc_id", "n_shingles", "component_id") \
        .union(sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id"))) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every row of ``documents``, at a similarity of 85 percent."""
    return near_duplicates(tables.read_table(spark, data_dir, "documents"), percent=85)
