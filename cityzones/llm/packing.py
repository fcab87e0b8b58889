"""Pack tokenized documents into training sequences with little padding.

Every partition keeps a fixed number of open windows. A piece goes to the fullest window that
holds it whole. When none does, the fullest window is closed; if its gap is worth a cut, the
piece first fills it. Windows still open at the end of their partitions are merged: their
pieces are strung together, and the last rest is cut at powers of two, which need no padding.

A null text is an empty one: its document is the end token alone. Equal rows are packed one by one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.llm import hashing, tables
from cityzones.llm.groups import runs_of_keys
from cityzones.llm.tokens import ColumnTokenizer, default_vocabulary
from cityzones.llm.workers import frugal

MERGED_PARTITIONS = 32
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary, open boolean")


class Packer:
    """Places pieces of documents in windows of ``length`` tokens; closed ones go to ``rows``."""

    def __init__(self, length: int, windows: int, least_cut: int, first_id: int):
        self.length, self.windows, self.least_cut = length, windows, least_cut
        self.next_id = first_id
        self.open: list[tuple[int, int]] = []  # free tokens and window, fullest first
        self.held: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        start, total = 0, len(ids)
        while total - start >= self.length:
            self.rows.append((doc_id, start, self.length, total, self.next_id, 0,
                              ids[start:start + self.length].tobytes(), False))
            self.next_id += 1
            start += self.length
        while start < total:
            need = total - start
            best = bisect_left(self.open, (need, -1))
            if best == len(self.open) and len(self.open) >= self.windows:
                free, window = self.open[0]
                if free >= self.least_cut:
                    self._put(0, doc_id, start, ids[start:start + free], total)
                    start += free
                else:
                    self._close(0)
                continue
            if best == len(self.open):
                self.held[self.next_id] = []
                self.open.append((self.length, self.next_id))
                self.next_id += 1
            self._put(best, doc_id, start, ids[start:], total)
            start = total

    def _put(self, at: int, doc_id: int, start: int, ids: np.ndarray, total: int) -> None:
        free, window = self.open.pop(at)
        self.held[window].append((doc_id, start, len(ids), total, window, self.length - free, ids.tobytes(), False))
        insort(self.open, (free - len(ids), window))
        if free == len(ids):
            self._close(0)

    def _close(self, at: int) -> None:
        self.rows += self.held.pop(self.open.pop(at)[1])

    def taken(self, last: bool = False) -> pa.RecordBatch:
        """The rows placed for good; with ``last``, also those of open windows, marked as open."""
        if last:
            self.rows += [(*row[:-1], True) for window in self.held.values() for row in window]
        columns = list(zip(*self.rows)) or [[]] * 8
        self.rows = []
        names = [x.split()[0] for x in PIECES.split(", ")]
        kinds = [pa.int64()] * 6 + [pa.binary(), pa.bool_()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _pack(vocabulary: str, end_id: int, length: int, windows: int, least_cut: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ColumnTokenizer(vocabulary)
        packer = Packer(length, windows, least_cut, TaskContext.get().partitionId() << 32)
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for row, data, bounds in hashing.slices(batch["text"]):
                ids, at = tokenizer.encode(data, bounds)
                for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                    packer.add(doc_ids[row + i], np.append(ids[a:b], np.uint32(end_id)))
                yield packer.taken()
        yield packer.taken(last=True)
    return run


def _merge(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of_keys(batches, "merged"):
            group = table["merged"][0].as_py()
            packer = Packer(length, 0, 0, 0)
            pieces = table.to_pylist()
            left = sum(piece["length"] for piece in pieces)
            sequence, room, filled = (1 << 62) + (group << 32), 0, 0
            for piece in pieces:
                ids, start = np.frombuffer(piece["ids"], np.uint32), 0
                while start < len(ids):
                    if not room:
                        sequence += 1
                        room, filled = min(length, 1 << (left.bit_length() - 1)) if left < length else length, 0
                    part = ids[start:start + room]
                    packer.rows.append((piece["doc_id"], piece["start"] + start, len(part), piece["doc_tokens"],
                                        sequence, filled, part.tobytes(), False))
                    start, room, filled, left = start + len(part), room - len(part), filled + len(part), left - len(part)
            yield packer.taken()
    return run


def pack(docs: DataFrame, length: int = 2048, windows: int = 64, least_cut: int = 16, end_id: int = 1,
         vocabulary: str | None = None) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``length`` tokens.

    Each document's tokens end with ``end_id``. ``ids`` holds a piece's tokens as little-endian
    unsigned 32-bit numbers, ``start`` and ``offset`` count tokens in the document and in the
    sequence. ``windows`` are open at a time, and gaps below ``least_cut`` tokens are padded."""
    packed = tables.stored(tables.texts(docs).mapInArrow(
        frugal(_pack(vocabulary or default_vocabulary(), end_id, length, windows, least_cut)), PIECES), "packed")
    left = packed.where("open").withColumn("merged", F.shiftright("sequence_id", 32) / MERGED_PARTITIONS) \
        .withColumn("merged", F.floor("merged")).repartition("merged") \
        .sortWithinPartitions("merged", "sequence_id", "offset")
    return packed.where("not open").union(left.mapInArrow(frugal(_merge(length)), PIECES)).drop("open")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every row of ``documents`` lies in the packed sequences, with a
    checksum of its ids."""
    return pack(tables.read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
