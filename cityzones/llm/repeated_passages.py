"""Remove passages that occur earlier in the corpus, byte for byte.

A byte goes when a string of ``least`` bytes that covers it also starts earlier: in a document of
smaller id, or further up in the same one. Strings are looked for in the input as it is.

1. Of all short grams in a window of ``least`` bytes, the one with the smallest hash is its
   anchor. Equal windows have equal anchors, so they meet when windows are grouped by anchor.
   Neighbouring windows with one anchor form a stretch, and its text is hashed too.
2. Stretches with equal text are settled at once: all but the earliest go.
3. The different stretches of an anchor are compared by an enhanced suffix array: sorted
   suffixes with the lengths of their common prefixes. A stack scan over these finds the
   intervals of the common-prefix tree. One whose members are preceded by different bytes is a
   maximal repeat; all its occurrences but the earliest go. Only the earliest is handed on to the
   enclosing interval, so nested repeats list each occurrence once.
4. An anchor with very many different stretches is cut into blocks. Windows that come first in
   their block are then compared across blocks by their digest.

Null and empty texts, and texts shorter than ``least``, lose nothing. A repeated row counts as one
document with its first copy, and each copy loses the same bytes. Rows without a doc_id, or with
one that stands for different texts, have no place among the others: they lose nothing, and nothing
is removed because of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.llm import hashing, tables
from cityzones.llm.decontamination import merged_spans
from cityzones.llm.groups import bounds_of_keys, runs_of_keys
from cityzones.llm.workers import frugal

GRAM = 32
SLICE_BYTES = 1_000_000
BUCKET_ROWS = 4096
BLOCK_STRETCHES = 2048
SPANS = "doc_id long, start long, size long"
_PLACE = np.uint64(0x7FFF_FFFF)
_APART = 1 << 20  # more than the length of any stretch


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def stretches(data: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, text hash, row, start in the row and size of every stretch."""
    if len(data) < least:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums, inverse = hashing.prefix_sums(data, hashing.EXACT), hashing.powers(len(data))[1]
    grams = hashing.mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(data) - GRAM + 1])
    marked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchors = (sliding_minimum(marked, least - GRAM + 1) & _PLACE).astype(np.int64)
    # Windows that reach into the next row do not count.
    whole = np.zeros(len(anchors) + 1, np.int32)
    fits = np.diff(bounds) >= least
    np.add.at(whole, bounds[:-1][fits], 1)
    np.add.at(whole, bounds[1:][fits] - least + 1, -1)
    whole = np.cumsum(whole[:-1]) > 0
    new = whole.copy()
    new[1:] &= (anchors[1:] != anchors[:-1]) | ~whole[:-1]
    new[bounds[:-1][fits]] = True
    first = np.flatnonzero(new)
    ends = np.append(first[1:], len(anchors))
    stops = bounds[1:][np.searchsorted(bounds, first, "right") - 1] - least + 1
    sizes = np.minimum(ends, stops) - first + least - 1
    row = np.searchsorted(bounds, first, "right") - 1
    text = hashing.mix((sums[first + sizes] - sums[first]) * inverse[first])
    # Anchors are minima, so their hashes are small; mixed again, they spread evenly over buckets.
    return hashing.mix(grams[anchors[first]]), text, row, first - bounds[row], sizes


def earliest(anchor: np.ndarray, text: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by anchor, text and place, and where in that order a new text begins.

    Stretches of repeated rows share a place, and only one of them is listed."""
    order = np.lexsort((start, doc, text, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text[order]) != 0) | (np.diff(anchor[order]) != 0)
    other = new.copy()
    other[1:] |= (np.diff(doc[order]) != 0) | (np.diff(start[order]) != 0)
    return order[other], new[other]


def _spans(doc: np.ndarray, start: np.ndarray, size: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int64()),
                            "size": pa.array(size, pa.int64()), **more})


_COLUMNS = {"anchors": np.uint64, "texts": np.uint64, "docs": np.int64, "starts": np.int64, "sizes": np.uint16}


def _parts(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
    """Document ids and stretches of one slice of texts after another. A longer text comes in
    parts that overlap by less than a window."""
    for batch in batches:
        for row, data, bounds in hashing.slices(batch["text"], SLICE_BYTES):
            ids = batch["doc_id"].slice(row, len(bounds) - 1).to_numpy()
            if len(data) <= SLICE_BYTES:
                yield ids, stretches(data, bounds, least)
                continue
            for at in range(0, len(data), SLICE_BYTES):
                part = data[at:at + SLICE_BYTES + least - 1]
                anchor, text, own, start, size = stretches(part, np.array([0, len(part)]), least)
                yield ids, (anchor, text, own, start + at, size)


def _gather(buckets: int, least: int):
    """Stretches by range of anchor hash. Copies within a slice are told apart at once, and
    stand in rows of negative buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, (anchor, text, own, start, size) in _parts(batches, least):
            doc = ids[own]
            order, new = earliest(anchor, text, doc, start)
            gone, order = order[~new], order[new]
            anchor = anchor[order]
            bucket = ((anchor >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            edges = bounds_of_keys(bucket) if len(order) else np.zeros(1, int)
            kept = dict(zip(_COLUMNS, (anchor, text[order], doc[order], start[order], size[order])))
            copies = {"docs": doc[gone], "starts": start[gone], "sizes": size[gone]}
            rows = {"bucket": pa.array([*bucket[edges[:-1]].tolist(), -1], pa.int64())}
            for name, kind in _COLUMNS.items():
                column = kept[name].astype(kind)
                rest = copies[name].astype(kind).tobytes() if name in copies else b""
                rows[name] = pa.array([*(column[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])), rest], pa.binary())
            yield pa.record_batch(rows)
    return run


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the copies that a slice found within itself."""
    for batch in batches:
        own = [np.frombuffer(b"".join(batch[c].to_pylist()), k) for c, k in
               (("docs", np.int64), ("starts", np.int64), ("sizes", np.uint16))]
        yield _spans(*own)


def _compare(most: int):
    """Copies of a text beyond the earliest, and stretches whose anchor has several texts.

    Of the latter, ``anchor`` is filled. An anchor with over ``most`` texts is crowded, and
    ``block`` numbers its blocks from 0; it is -1 for others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of_keys(batches, "bucket"):
            anchor, text, doc, start, size = (
                np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in _COLUMNS.items())
            order, new = earliest(anchor, text, doc, start)
            copies, order = order[~new], order[new]
            edges = bounds_of_keys(anchor[order])
            texts = np.repeat(np.diff(edges), np.diff(edges))
            within = np.arange(len(order)) - np.repeat(edges[:-1], np.diff(edges))
            block = np.where(texts > most, within // most, -1)[texts > 1]
            order = order[texts > 1]
            none = pa.nulls(len(copies), pa.int64())
            yield _spans(doc[copies], start[copies], size[copies], anchor=none, block=none)
            yield _spans(doc[order], start[order], size[order], anchor=pa.array(anchor[order].view(np.int64)),
                         block=pa.array(block, pa.int64()))
    return run


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each stretch that is to be compared."""
    for batch in batches:
        for data, doc, asked in zip(batch["text"], batch["doc_id"], batch["asked"]):
            data, rows = data.as_py().encode(), asked.as_py()
            yield pa.record_batch({
                "anchor": pa.array([r["anchor"] for r in rows], pa.int64()),
                "block": pa.array([r["block"] for r in rows], pa.int64()),
                "doc_id": pa.array([doc.as_py()] * len(rows), pa.int64()),
                "start": pa.array([r["start"] for r in rows], pa.int64()),
                "text": pa.array([data[r["start"]:r["start"] + r["size"]] for r in rows], pa.binary())})


class SuffixArray:
    """Sorted suffixes of ``least`` bytes or more of several short texts, and their common prefixes."""

    def __init__(self, texts: list[bytes], least: int):
        sizes = np.array([len(t) for t in texts])
        width = int(sizes.max())
        buffer = np.frombuffer(b"".join(texts) + bytes(width), np.uint8)
        counts = sizes - least + 1
        within = hashing.ranges(np.zeros(len(texts), np.int64), counts)
        of_text = np.repeat(np.arange(len(texts)), counts)
        places = within + np.repeat(np.cumsum(sizes) - sizes, counts)
        left = sizes[of_text] - within
        suffixes = np.lib.stride_tricks.sliding_window_view(buffer, width)[places]
        suffixes[np.arange(width) >= left[:, None]] = 0
        order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
        suffixes = suffixes[order]
        differ = np.column_stack([suffixes[1:] != suffixes[:-1], np.ones(len(order) - 1, bool)])
        self.text, self.offset = of_text[order], within[order]
        self.common = np.minimum(differ.argmax(1), np.minimum(left[order][1:], left[order][:-1]))
        # The byte before each suffix; at the start of a text it is unknown and counts as different.
        self.before = np.where(self.offset > 0, buffer[places[order] - 1], -1 - self.text)

    def repeats(self, least: int, rank: np.ndarray) -> tuple[list[int], list[int]]:
        """Occurrences of maximal repeats that have an earlier one, each once, and their lengths.

        ``rank`` orders the suffixes by their place in the corpus."""
        # How far back the byte before stays the same: an interval is diverse if it starts earlier.
        same = np.concatenate([[0], np.flatnonzero(np.diff(self.before)) + 1])
        since = same[np.searchsorted(same, np.arange(len(self.before)), "right") - 1].tolist()
        rank, before = rank.tolist(), self.before.tolist()
        gone: list[int] = []
        sizes: list[int] = []
        stack: list[tuple[int, int]] = []
        # Suffixes that no closed interval has reported, each with the first place of the last
        # interval for which it stands as the earliest.
        waiting: list[tuple[int, int]] = []
        for i, length in enumerate([*self.common.tolist(), 0]):
            first = i
            waiting.append((i, i))
            while stack and stack[-1][0] > length:
                size, first = stack.pop()
                members = []
                while waiting and waiting[-1][0] >= first:
                    members.append(waiting.pop()[1])
                kept = min(members, key=rank.__getitem__)
                waiting.append((first, kept))
                # Without different bytes before, a repeat that starts a byte earlier covers this one.
                if since[i] > first or before[first] < 0:
                    gone += [m for m in members if m != kept]
                    sizes += [size] * (len(members) - 1)
            if length >= least and (not stack or stack[-1][0] < length):
                stack.append((length, first))
        return gone, sizes


def _repeats(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of_keys(batches, "together", 1000):
            places = np.column_stack([table["doc_id"].to_numpy(), table["start"].to_numpy()])
            # The stretches of a repeated row come once for each of its copies.
            table = table.take(np.unique(places, axis=0, return_index=True)[1]).combine_chunks()
            index = SuffixArray(table["text"].to_pylist(), least)
            doc, crowded = table["doc_id"].to_numpy()[index.text], table["block"].to_numpy()[index.text] >= 0
            start = table["start"].to_numpy()[index.text] + index.offset
            rank = np.empty(len(doc), np.int64)
            rank[np.lexsort((start, doc))] = np.arange(len(doc))
            gone, sizes = (np.array(x, np.int64) for x in index.repeats(least, rank))
            # Occurrences that overlap within a stretch are one span.
            begin = index.text[gone] * _APART + index.offset[gone]
            begin, end = merged_spans(begin, begin + sizes)
            text, offset = np.divmod(begin, _APART)
            yield _spans(table["doc_id"].to_numpy()[text], table["start"].to_numpy()[text] + offset, end - begin,
                         window=pa.nulls(len(text), pa.binary()))
            if crowded.any():
                new = np.concatenate([[True], index.common < least])
                groups = np.cumsum(new) - 1
                first = np.full(groups[-1] + 1, len(doc))
                np.minimum.at(first, groups, rank)
                kept = np.flatnonzero((first[groups] == rank) & crowded)
                texts = table["text"].to_pylist()
                digests = [hashlib.blake2b(texts[t][o:o + least], digest_size=16).digest()
                           for t, o in zip(index.text[kept].tolist(), index.offset[kept].tolist())]
                yield _spans(doc[kept], start[kept], np.full(len(kept), least), window=pa.array(digests, pa.binary()))
    return run


def repeated_spans(docs: DataFrame, least: int = 100, block: int = BLOCK_STRETCHES) -> DataFrame:
    """Spans that occur earlier, overlapping each other: doc_id, start, size in bytes."""
    buckets = docs.count() // BUCKET_ROWS + 1
    texts = tables.texts(docs).where("doc_id is not null")
    content = F.xxhash64("text")
    unclear = tables.stored(texts.groupBy("doc_id").agg(F.min(content).alias("a"), F.max(content).alias("b"))
                            .where("a != b").select("doc_id"), "unclear")
    if not unclear.isEmpty():
        texts = texts.join(unclear, "doc_id", "left_anti")
    gathered = tables.stored(texts.mapInArrow(frugal(_gather(buckets, least)), "bucket long, anchors binary, texts binary, "
                                              "docs binary, starts binary, sizes binary"), "stretches")
    settled = gathered.where("bucket < 0").mapInArrow(frugal(_settled), SPANS)
    compared = tables.stored(gathered.where("bucket >= 0").repartition("bucket").sortWithinPartitions("bucket")
                             .mapInArrow(frugal(_compare(block)), f"{SPANS}, anchor long, block long"), "compared")
    asked = compared.where("anchor is not null").groupBy("doc_id") \
        .agg(F.collect_list(F.struct("start", "size", "anchor", "block")).alias("asked"))
    found = tables.stored(
        texts.join(asked, "doc_id").mapInArrow(frugal(_extract), "anchor long, block long, doc_id long, start long, text binary")
        .withColumn("together", F.xxhash64("anchor", "block")).repartition("together").sortWithinPartitions("together")
        .mapInArrow(frugal(_repeats(least)), f"{SPANS}, window binary"), "repeats")
    windows = found.where("window is not null")
    first = tables.stored(windows.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("c"))
                          .where("c > 1"), "windows")
    across = windows.join(first, "window").where("first != struct(doc_id, start)")
    columns = ["doc_id", "start", "size"]
    return settled.union(compared.where("anchor is null").select(columns)) \
        .union(found.where("window is null").select(columns)).union(across.select(columns))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for data, starts, sizes in zip(batch["text"], batch["starts"], batch["sizes"]):
            data = data.as_py().encode()
            start, size = (np.array(x.as_py() or [], np.int64) for x in (starts, sizes))
            a, b = merged_spans(start, start + size)
            kept = b"".join(data[x:y] for x, y in zip([0, *b.tolist()], [*a.tolist(), len(data)]))
            rows.append((len(data), int((b - a).sum()), len(a), kept))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.record_batch({"doc_id": batch["doc_id"], **{
            name: pa.array(column, kind) for name, column, kind in
            zip(("n_bytes", "n_removed", "n_spans", "kept"), columns, (pa.int64(),) * 3 + (pa.binary(),))}})


def remove_repeats(docs: DataFrame, least: int = 100, block: int = BLOCK_STRETCHES) -> DataFrame:
    """What is left of every document: doc_id, n_bytes, n_removed, n_spans, kept (bytes).

    A cut may fall inside a character, so ``kept`` is binary."""
    spans = repeated_spans(docs, least, block).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "size")).alias("spans"))
    return tables.texts(docs).join(spans, "doc_id", "left") \
        .select("doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.size").alias("sizes")) \
        .mapInArrow(frugal(_remove), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every row of ``documents`` loses as a repeat of earlier text."""
    return remove_repeats(tables.read_table(spark, data_dir, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
