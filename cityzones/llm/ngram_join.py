"""Exact Jaccard join of documents on their word n-grams, by prefix trees.

Documents are sets of distinct five-word shingles. Two documents are linked when the Jaccard
similarity of their sets reaches ``percent`` / 100, and linked documents form components. No link
is missed: every step only drops what provably has no partner.

1. A set with a partner shares most of its shingles with it, so of any fixed part of all shingles
   it may miss but few in other sets. A part of them (those with a small hash) is grouped by hash
   range, and sets that miss more are alone. Only the others go on, one for each group of copies.
2. In the order from rare to frequent shingles, the first ones of two linked sets have one in
   common. Sets that share one form a candidate group.
3. The sets of a group are stored in a prefix tree, shared shingles first. One walk down the tree
   counts what a set has in common with all others: the overlap with a shared beginning is counted
   once, and a branch is left as soon as what remains cannot reach the similarity any more.
4. Sets that are linked already need no comparison with each other. So a group of n near copies
   costs about n comparisons, not n squared. A group too large for one task is cut into blocks that
   have some members in common. Blocks usually join through these; what is still apart is compared
   with the whole group.

Empty and null texts, or texts without a word, have no shingles and stay alone. A text of fewer
than five words is one shingle. Repeated rows are copies. Rows without a doc_id have no component,
and link nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.llm import hashing, tables
from cityzones.llm.groups import bounds_of_keys, runs_of_keys
from cityzones.llm.near_duplicates import shingle_sets
from cityzones.llm.workers import frugal
from cityzones.operators.grid import connected_components

# The part of all shingles that the first step looks at. Small sets are looked at in full.
PART = 0.4
SMALL_SET = 64
DOCS_PER_RANGE = 1024
SETS_PER_PART = 50_000
HELD = 4_000_000
BLOCK_SHINGLES = 2_000_000
PIVOTS = 4
LONGEST_EDGE = 64


def _in_part(shingles: np.ndarray) -> np.ndarray:
    return shingles < np.uint64(PART * 2**64)


def _digests(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two 64-bit sums for every set; the first one names the set from here on."""
    out = np.zeros((len(bounds) - 1, 2), np.uint64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled, 0] = np.add.reduceat(hashing.mix(shingles + np.uint64(1)), bounds[:-1][filled])
        out[filled, 1] = np.add.reduceat(hashing.mix(shingles), bounds[:-1][filled])
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, shingles, bounds in shingle_sets(batch["text"]):
            sizes = np.diff(bounds)
            inside = np.diff(np.concatenate([[0], np.cumsum(_in_part(shingles))])[bounds])
            digests = _digests(shingles, bounds).view(np.int64)
            yield pa.record_batch({
                "doc_id": batch["doc_id"].slice(row, len(sizes)), "n_shingles": pa.array(sizes.astype(np.int64)),
                "set": pa.array(digests[:, 0]), "check": pa.array(digests[:, 1]),
                "tested": pa.array(np.where(sizes <= SMALL_SET, sizes, inside).astype(np.int64))})


def _in_several(shingles: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by shingle, where each shingle begins, and whether it is in more than one set."""
    order = np.argsort(shingles, kind="stable")
    starts = bounds_of_keys(shingles[order])[:-1] if len(order) else np.zeros(0, np.int64)
    several = np.minimum.reduceat(sets[order], starts) != np.maximum.reduceat(sets[order], starts) if len(order) else starts > 0
    return order, starts, several


def _by_range(ranges: int, percent: int):
    """Shingles and their sets by range of hash. A shingle that several sets of a slice hold is
    counted for them at once, and only two of them are passed on, so that other slices see it.

    In each row, the first ``open`` entries are still to be counted."""
    def packed(shingles: np.ndarray, sets: np.ndarray) -> pa.RecordBatch:
        order, starts, several = _in_several(shingles, sets)
        lengths = np.diff(np.append(starts, len(order)))
        counted = np.repeat(several, lengths)
        done, counts = np.unique(sets[order][counted], return_counts=True)
        alone = order[~counted]
        low = np.minimum.reduceat(sets[order], starts)[several]
        high = np.maximum.reduceat(sets[order], starts)[several]
        known = shingles[order][starts[several]]
        shingles = np.concatenate([shingles[alone], known, known])
        sets = np.concatenate([sets[alone], low, high])
        settled = np.arange(len(sets)) >= len(alone)
        place = ((shingles >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        order = np.lexsort((settled, place))
        edges = bounds_of_keys(place[order])
        # The range tells the upper bits of a hash, so 32 more are enough.
        parts = [(hashing.mix(shingles[order]) >> np.uint64(32)).astype(np.uint32), sets[order]]
        return pa.record_batch({
            "range": pa.array(place[order][edges[:-1]].astype(np.int64)),
            "open": pa.array([int((~settled[order[a:b]]).sum()) for a, b in zip(edges[:-1], edges[1:])], pa.int64()),
            **{name: pa.array([part[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())
               for name, part in zip(("shingles", "sets"), parts)},
            "counted": pa.array([np.column_stack([done, counts.astype(np.uint64)]).tobytes(), *[None] * (len(edges) - 2)], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for _, shingles, bounds in shingle_sets(batch["text"]):
                sizes = np.diff(bounds)
                names = np.repeat(_digests(shingles, bounds)[:, 0], sizes)
                # All that a small set may be linked with is given in full, too.
                kept = _in_part(shingles) | np.repeat(sizes * percent <= SMALL_SET * 100, sizes)
                held.append((shingles[kept], names[kept]))
                rows += len(held[-1][0])
                if rows >= HELD:
                    yield packed(*map(np.concatenate, zip(*held)))
                    held, rows = [], 0
        if rows:
            yield packed(*map(np.concatenate, zip(*held)))
    return run


def _summed(names: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names, rising, and the sums of their counts."""
    distinct, which = np.unique(np.concatenate(names), return_inverse=True)
    return distinct, np.bincount(which, np.concatenate(counts), len(distinct)).astype(np.uint64)


def _count_shared(parts: int):
    """How many looked-at shingles of each set are in another set as well, by range of sets.

    A set has such counts from many ranges of shingles, so they travel packed, not row by row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of_keys(batches, "range"):
            shingles = np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint32)
            sets = np.frombuffer(b"".join(table["sets"].to_pylist()), np.uint64)
            lengths = np.array([len(x) // 8 for x in table["sets"].to_pylist()])
            to_count = hashing.ranges(np.zeros(len(lengths), np.int64), lengths) < np.repeat(table["open"].to_numpy(), lengths)
            order, starts, several = _in_several(shingles, sets)
            several = np.repeat(several, np.diff(np.append(starts, len(order))))
            found = sets[order][several & to_count[order]]
            before = np.frombuffer(b"".join(x for x in table["counted"].to_pylist() if x), np.uint64).reshape(-1, 2)
            names, counts = _summed([found, before[:, 0]], [np.ones(len(found), np.uint64), before[:, 1]])
            part = ((names >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            edges = bounds_of_keys(part) if len(part) else np.zeros(1, np.int64)
            yield pa.record_batch({"part": pa.array(part[edges[:-1]].astype(np.int64)), **{
                name: pa.array([x[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())
                for name, x in (("names", names), ("counts", counts.astype(np.uint32)))}})
    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in runs_of_keys(batches, "part"):
        names, counts = _summed(*([np.frombuffer(x, kind) for x in table[name].to_pylist()]
                                  for name, kind in (("names", np.uint64), ("counts", np.uint32))))
        yield pa.record_batch({"set": pa.array(names.view(np.int64)), "shared": pa.array(counts.astype(np.int64))})


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, shingles, bounds in shingle_sets(batch["text"]):
            digests = _digests(shingles, bounds).view(np.int64)
            same = (digests[:, 0] == batch["set"].slice(row, len(digests)).to_numpy()) \
                & (digests[:, 1] == batch["check"].slice(row, len(digests)).to_numpy())
            yield pa.record_batch({
                "set": pa.array(digests[:, 0]),
                "shingles": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int64)))}).filter(pa.array(same))


class PrefixTree:
    """Sets of numbers, each rising, stored by their common beginnings.

    Every node is a run of numbers that follows its parent's; long runs are cut."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.flat = np.concatenate(sets)
        begin = np.cumsum(self.sizes) - self.sizes
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        start, length, depth, parent, leaf = [], [], [], [], []
        path: list[tuple[int, int]] = [(-1, 0)]  # nodes from the root to the last set, with their end depths
        last = sets[order[0]][:0]
        for i in order:
            own = sets[i]
            least = min(len(own), len(last))
            differ = np.flatnonzero(own[:least] != last[:least])
            common = int(differ[0]) if len(differ) else least
            while path[-1][1] > common:
                node, end = path.pop()
                above = path[-1][1]
                if above < common:
                    # The set leaves in the middle of a run: cut it there.
                    start.append(start[node]), length.append(common - above), depth.append(common)
                    parent.append(parent[node]), leaf.append(-1)
                    start[node] += common - above
                    length[node] = end - common
                    parent[node] = len(start) - 1
                    path.append((parent[node], common))
            while path[-1][1] < len(own):
                above = path[-1][1]
                end = min(len(own), above + LONGEST_EDGE)
                start.append(int(begin[i]) + above), length.append(end - above), depth.append(end)
                parent.append(path[-1][0]), leaf.append(-1)
                path.append((len(start) - 1, end))
            leaf[path[-1][0]] = i
            last = own
        self.start, self.length, self.depth, self.parent, self.leaf = map(np.array, (start, length, depth, parent, leaf))
        self.final = self.flat[self.start + self.length - 1]
        self.shortest = np.where(self.leaf >= 0, self.sizes[self.leaf], np.iinfo(np.int64).max)
        self.longest = np.where(self.leaf >= 0, self.sizes[self.leaf], 0)
        for node in np.argsort(-self.depth, kind="stable").tolist():
            if (above := parent[node]) >= 0:
                self.shortest[above] = min(self.shortest[above], self.shortest[node])
                self.longest[above] = max(self.longest[above], self.longest[node])
        self.children = np.argsort(self.parent, kind="stable")
        self.first_child = np.searchsorted(self.parent[self.children], np.arange(-1, len(start) + 1))
        self.marked = np.zeros(int(self.flat.max()) + 1, bool)

    def similar(self, own: np.ndarray, percent: int) -> np.ndarray:
        """The stored sets whose Jaccard similarity with ``own`` reaches ``percent`` / 100."""
        self.marked[own] = True
        nodes = self.children[:self.first_child[1]]
        overlap = np.zeros(len(nodes), np.int64)
        found = []
        while len(nodes):
            runs = self.marked[self.flat[hashing.ranges(self.start[nodes], self.length[nodes])]]
            overlap = overlap + np.add.reduceat(runs, np.cumsum(self.length[nodes]) - self.length[nodes], dtype=np.int64)
            left = np.minimum(len(own) - np.searchsorted(own, self.final[nodes], "right"), self.longest[nodes] - self.depth[nodes])
            least = np.maximum(self.shortest[nodes], overlap)
            going = (100 + percent) * (overlap + left) >= percent * (len(own) + least)
            nodes, overlap = nodes[going], overlap[going]
            ends = self.leaf[nodes]
            reached = (ends >= 0) & ((100 + percent) * overlap >= percent * (len(own) + self.sizes[ends]))
            found.append(ends[reached])
            low, high = self.first_child[nodes + 1], self.first_child[nodes + 2]
            nodes, overlap = self.children[hashing.ranges(low, high - low)], np.repeat(overlap, high - low)
        self.marked[own] = False
        return np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64)


def in_shared_order(shingles: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Each set as rising numbers; the more sets hold a shingle, the smaller its number."""
    _, number, count = np.unique(shingles, return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
    return [np.sort(rank[number[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]


def link_sets(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets, given that those with equal labels are connected."""
    tree, labels, links = PrefixTree(sets), labels.copy(), []
    waiting = np.ones(len(sets), bool)
    while True:
        left = np.flatnonzero(waiting)
        names, of_left, count = np.unique(labels[left], return_inverse=True, return_counts=True)
        if len(names) < 2:
            # All pairs of waiting sets are connected, and each other pair has been compared.
            return links
        i = left[np.argmax(of_left != count.argmax())]
        waiting[i] = False
        for j in tree.similar(sets[i], percent).tolist():
            if labels[j] != labels[i]:
                labels[labels == labels[j]] = labels[i]
                links.append((int(i), j))


def _links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of_keys(batches, "task", 500):
            table = table.combine_chunks()
            names, labels = table["set"].to_numpy(), table["label"].to_numpy()
            column = table["shingles"].combine_chunks()
            offsets, shingles = column.offsets.to_numpy(), column.values.to_numpy()
            at = bounds_of_keys(table["task"].to_numpy())
            links = []
            for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                own = shingles[offsets[a]:offsets[b]]
                sets = in_shared_order(own, offsets[a:b + 1] - offsets[a])
                links += [(names[a + i], names[a + j]) for i, j in link_sets(sets, labels[a:b], percent)]
            src, dst = zip(*links) if links else ([], [])
            yield pa.record_batch({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})
    return run


def _compared(tasks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links found by tasks (task, set, label)."""
    rows = tasks.join(sets.select("set", "shingles"), "set").repartition("task").sortWithinPartitions("task", "set")
    return tables.stored(rows.select("task", "set", "label", "shingles").mapInArrow(frugal(_links(percent)), "src long, dst long"), "links")


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()


def _number(share: str, name: str = "set"):
    return F.pmod(F.xxhash64(name), F.col(share))


def connect(groups: DataFrame, sets: DataFrame, percent: int, block: int = BLOCK_SHINGLES) -> DataFrame:
    """Component of every linked set (id, component), given candidate groups (group, set, n_shingles)."""
    sizes = groups.groupBy("group").agg(F.ceil(F.sum("n_shingles") / block).alias("blocks"))
    members = tables.stored(groups.join(sizes, "group"), "groups")
    large = members.where("blocks > 1")
    pivots = large.groupBy("group", "blocks", F.pmod(F.xxhash64("set", F.lit(1)), F.lit(PIVOTS)).alias("k")) \
        .agg(F.min("set").alias("set")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    blocks = members.withColumn("block", _number("blocks"))
    dealt = blocks.select("group", "block", "set").union(pivots.select("group", "block", "set")).distinct()
    links = _compared(dealt.select(F.xxhash64("group", "block").alias("task"), "set", F.col("set").alias("label")), sets, percent)
    found = connected_components(_nodes(links), links)
    # Blocks that did not join: everything outside the largest component meets the whole group.
    labelled = large.join(found, large["set"] == found["id"], "left") \
        .select("group", "set", "n_shingles", "blocks", F.coalesce("component", "set").alias("label"))
    main = labelled.groupBy("group", "label").agg(F.sum("n_shingles").alias("n")).groupBy("group").agg(
        F.max_by("label", "n").alias("main"), F.ceil((F.sum("n") - F.max("n")) / block).alias("parts")).where("parts > 0")
    apart = tables.stored(labelled.join(main, "group"), "apart")
    if apart.isEmpty():
        return found
    part, own = _number("parts"), _number("blocks")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    dealt = apart.select("group", "set", "label", own.alias("block"), every("parts").alias("part")).union(
        apart.where("label != main").select("group", "set", "label", every("blocks").alias("block"), part.alias("part"))).distinct()
    more = _compared(dealt.select(F.xxhash64("group", "block", "part").alias("task"), "set", "label"), sets, percent)
    links = links.union(more)
    return connected_components(_nodes(links), links)


def ngram_components(docs: DataFrame, percent: int = 80, block: int = BLOCK_SHINGLES) -> DataFrame:
    """Component of every document: doc_id, n_shingles, component_id (its smallest doc_id)."""
    texts = tables.texts(docs)
    sketches = tables.stored(texts.mapInArrow(
        frugal(_sketches), "doc_id long, n_shingles long, set long, check long, tested long"), "sketches")
    n = sketches.count()
    shared = texts.mapInArrow(frugal(_by_range(n // DOCS_PER_RANGE + 1, percent)),
                              "range long, open long, shingles binary, sets binary, counted binary") \
        .repartition("range").sortWithinPartitions("range") \
        .mapInArrow(frugal(_count_shared(n // SETS_PER_PART + 1)), "part long, names binary, counts binary") \
        .repartition("part").sortWithinPartitions("part").mapInArrow(frugal(_add_up), "set long, shared long")
    spare = F.floor((100 - percent) * F.col("n_shingles") / 100)
    distinct = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set", "check", "n_shingles", "tested") \
        .agg(F.min("doc_id").alias("doc_id"))
    sought = tables.stored(distinct.join(shared, "set", "left").where(F.coalesce("shared", F.lit(0)) >= F.col("tested") - spare)
                           .select("doc_id", "set", "check"), "sought")
    # The wanted ids grow with the corpus, so they are never broadcast.
    sets = tables.stored(texts.join(sought.hint("merge"), "doc_id").mapInArrow(frugal(_full_sets), "set long, shingles array<long>")
                         .dropDuplicates(["set"]).withColumn("n_shingles", F.size("shingles").cast("long")), "sets")
    each = sets.select("set", "n_shingles", F.explode("shingles").alias("shingle"))
    frequent = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    # Shingles of one set alone would come first; of what follows them, so many may be the first in common.
    shared_ones = F.array_sort(F.collect_list(F.struct("n", "shingle")))["shingle"]
    firsts = each.join(frequent, "shingle").groupBy("set", "n_shingles").agg(shared_ones.alias("keys")) \
        .withColumn("most", (spare + 1 - F.col("n_shingles") + F.size("keys")).cast("int")).where("most > 0") \
        .select("set", "n_shingles", F.explode(F.slice("keys", F.lit(1), F.col("most"))).alias("key"))
    firsts = tables.stored(firsts, "keys")
    least = firsts.groupBy("key").agg(F.min("set").alias("least"), F.count("*").alias("n")).where("n > 1")
    edges = firsts.join(least, "key").select(F.col("set").alias("src"), F.col("least").alias("dst")).distinct()
    edges = tables.stored(edges, "candidates")
    groups = connected_components(_nodes(edges), edges).join(sets.select("set", "n_shingles"), F.col("id") == F.col("set")) \
        .select(F.col("component").alias("group"), "set", "n_shingles")
    found = connect(groups, sets, percent, block)
    linked = sketches.join(found, sketches["set"] == found["id"]).select("set", "component", "doc_id")
    named = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    copies = distinct.select("set", "check", F.col("doc_id").alias("least_copy"))
    of_set = found.join(named, "component").select(F.col("id").alias("set"), "component_id")
    return sketches.join(copies, ["set", "check"], "left").join(of_set, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "least_copy", "doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every row of ``documents``, linked at a similarity of 80 percent or more."""
    return ngram_components(tables.read_table(spark, data_dir, "documents"))
