"""Shared beginnings of conversations as a prefix tree, with totals over every subtree.

Conversations that begin with the same turns share the nodes of these turns, and training on the
tree instead of on every conversation saves the tokens of the shared turns. A node at depth d
stands for one sequence of d turns (role and text); the root is the empty sequence.

A node is named by its depth and its smallest member, the smallest conv_id that begins with it.
Its totals cover all nodes below it. Adding every node to all of its ancestors would grow with
the square of the depth, and passing totals up one level at a time would need a round for each
level. Both are bounded here by bands of ``band`` levels:

1. Within a band, a node is added to its ancestors of the same band.
2. The topmost nodes of all bands form a smaller tree, whose totals are found in the same way.
3. The completed total of a band's top is added to its ancestors in the band above.

Null roles and texts count as empty. Turns are taken in the order of ``turn``, nulls first; turns
that tie are put in an order of their own, the same in every conversation. Repeated rows are
turns of their own. Rows without a conv_id belong to no conversation and are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityzones.llm import tables

BAND = 16
IDS_PER_CHUNK = 4096
_WORD = r"[^\x20\x09-\x0D]+"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes on every conversation's way down from the root: conv_id, depth, owner (the
    node's smallest member), n_convs (its members) and words (of its last text).

    ``conversations`` may list further values of conv_id, which need not have any turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # Two 64-bit hashes stand for a turn, so texts are never shuffled.
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = tables.stored(hashed.withColumn("depth", F.row_number().over(order).cast("long")).select(
        "conv_id", "depth", "words",
        *[F.bit_xor(F.xxhash64("depth", h)).over(so_far).alias(h) for h in ("a", "b")]), "prefixes")
    nodes = prefixes.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.max("words").alias("words"))
    below = prefixes.drop("words").join(nodes, ["depth", "a", "b"]).select("conv_id", "depth", "owner", "n_convs", "words")
    ids = prefixes.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select("conv_id")).distinct()
    least, count = ids.agg(F.min("conv_id"), F.count("*")).first()
    root = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(least).cast("long").alias("owner"),
                      F.lit(count).cast("long").alias("n_convs"), F.lit(0).cast("long").alias("words"))
    return tables.stored(root.union(below), "paths")


def _sums(parts: DataFrame, measures: list[str]) -> DataFrame:
    return parts.groupBy("conv_id", "depth").agg(*[F.sum(m).alias(m) for m in measures])


def subtree_totals(paths: DataFrame, values: DataFrame, deepest: int, band: int = BAND) -> DataFrame:
    """Sum the columns of ``values`` over every node's subtree, its top included.

    ``values`` has a row (conv_id, depth, ...) for each node; ``deepest`` is the greatest depth."""
    measures = [c for c in values.columns if c not in ("conv_id", "depth")]
    way = Window.partitionBy("conv_id").orderBy("depth")
    in_band = Window.partitionBy("conv_id", F.expr(f"depth div {band}")).orderBy("depth")
    nodes = paths.select("conv_id", "depth", "owner", F.collect_list("owner").over(in_band).alias("within")) \
        .withColumn("above", F.lag("within").over(way)).where("conv_id = owner").drop("owner")

    def added(given: DataFrame, ancestors: str, nearest: int) -> DataFrame:
        """Rows for the listed ancestors, the last of which lies ``nearest`` levels up."""
        each = given.select("depth", F.size(ancestors).alias("n"), F.posexplode(ancestors).alias("at", "conv_id"), *measures)
        return _sums(each.withColumn("depth", F.col("depth") - nearest - F.col("n") + 1 + F.col("at")), measures)

    local = added(nodes.join(values, ["conv_id", "depth"]), "within", 0)
    if deepest < band:
        return local
    local = tables.stored(local, "band-totals")
    tops = [df.where(f"depth % {band} = 0").withColumn("depth", F.expr(f"depth div {band}")) for df in (paths, local)]
    complete = subtree_totals(*tops, deepest // band, band).where("depth > 0").withColumn("depth", F.col("depth") * band)
    return _sums(local.unionByName(added(nodes.join(complete, ["conv_id", "depth"]), "above", 1)), measures)


def tree_nodes(paths: DataFrame, band: int = BAND) -> DataFrame:
    """Every node: conv_id (smallest member), depth, parent_conv_id, n_convs, n_children, and
    over its subtree n_leaves (nodes without children) and saved_tokens (words that need not be
    repeated for its members)."""
    way = Window.partitionBy("conv_id").orderBy("depth")
    nodes = paths.withColumn("parent_conv_id", F.lag("owner").over(way)).where("conv_id = owner").drop("owner")
    children = nodes.where("depth > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = tables.stored(nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]), "nodes")
    values = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    return nodes.drop("words").join(subtree_totals(paths, values, deepest, band), ["conv_id", "depth"])


def conversation_ends(paths: DataFrame) -> DataFrame:
    """The node with which every conversation ends: conv_id and depth of the node, and member."""
    last = F.lead("depth").over(Window.partitionBy("conv_id").orderBy("depth")).isNull()
    return paths.withColumn("last", last).where("last") \
        .select(F.col("owner").alias("conv_id"), "depth", F.col("conv_id").alias("member"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv_id, depth, members in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "members"))):
            if (conv_id, depth) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256(members.encode())
            else:
                digest.update(f",{members}".encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    conv_id, depth, digest = zip(*rows) if rows else ([], [], [])
    return pa.record_batch({"conv_id": pa.array(conv_id, pa.int64()), "depth": pa.array(depth, pa.int64()),
                            "ends_sha256": pa.array(digest, pa.string())})


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending members that end at each node, to compare trees.

    Members are listed in chunks of neighbouring ids, and a node's chunks are hashed one after
    the other, so a node with very many members never lies in memory as a whole."""
    chunks = ends.groupBy("conv_id", "depth", F.expr(f"member div {IDS_PER_CHUNK}").alias("chunk")).agg(
        F.concat_ws(",", F.sort_array(F.collect_set("member")).cast("array<string>")).alias("members"))
    return chunks.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "chunk") \
        .mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")
