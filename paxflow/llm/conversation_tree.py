"""Which conversations begin alike: a tree of all their openings, with totals of every subtree.

A node stands for a sequence of turns that at least one conversation begins with. Its
parent is the same sequence without the last turn, down to the root without any turn.
Training on the tree instead of the conversations reads a shared turn once only;
``saved_words`` tells how many words that saves.

Totals rise from the leaves through bands of ``band`` depths. A node's values go to its
ancestors within its band only. The tops of the bands form a tree of their own, that many
times less deep, whose totals are found in the same way. Completed, each is handed to the
node above it and from there to that node's ancestors within the band. So a value is
never copied more than ``band`` times at once, and the number of steps grows with the
logarithm of the longest conversation.

Turns are ordered by turn number (null first), and equal numbers by role and text, so
repeated rows are repeated turns. Null roles and texts count as empty. Turns without a
conv_id belong to no conversation and are left out. Other columns are ignored. An empty
table gives an empty tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbering import numbered
from .storage import stored

BAND = 16
#: Turns of a conversation, and ids of a node, that are gathered in one group.
_BLOCK = 4096
#: A node with more than this share of all nodes as children is looked up apart.
_FEW_NODES = 1000


def no_turns() -> Column:
    """The root's identifier."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).alias("node")


def word_count(text: str) -> Column:
    """Words of a text column, separated by space and the control characters from tab to carriage return."""
    return F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def openings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words) for the first 1, 2, ... turns of every conversation.

    ``node`` identifies the sequence of turns: two 64-bit sums (exclusive or) of its turns'
    hashes, in which each turn's place counts. They are added up in blocks of turns, so a
    conversation may be of any length.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = turns.where("conv_id is not null").select("conv_id", "turn", text("role"), text("text"))
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    blocks = F.coalesce(F.floor(F.col("turn") / _BLOCK), F.lit(-(2**62)))
    turns = numbered(turns, ["conv_id"], blocks, order, "depth").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.expr(f"depth div {_BLOCK}").alias("block"),
        word_count("text").alias("words"), *[F.xxhash64(F.lit(c), "depth", "role", "text").alias(c) for c in "ab"])
    turns = stored(turns, "turns")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = turns.groupBy("conv_id", "block").agg(*[F.bit_xor(c).alias(c) for c in "ab"]).select(
        "conv_id", "block", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in "ab"])
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    total = {c: F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"before_{c}")) for c in "ab"}
    return turns.join(before, ["conv_id", "block"]).select(
        "conv_id", "depth", F.struct(*[total[c].alias(c) for c in "ab"]).alias("node"),
        F.struct(*[total[c].bitwiseXOR(F.col(c)).alias(c) for c in "ab"]).alias("parent"), "words")


def subtree_sums(paths: DataFrame, values: DataFrame, measures: list[str], band: int = BAND) -> DataFrame:
    """(node, depth, *measures), summed over each node's subtree.

    ``paths`` holds (conv_id, depth, node) for every node on every conversation's way down
    from depth 0, and ``values`` (node, depth, *measures) for every node.
    """
    level = F.expr(f"depth div {band}")
    way_down = Window.partitionBy("conv_id", level).orderBy("depth")
    lines = paths.select("conv_id", "depth", "node", F.collect_list("node").over(way_down).alias("line"))
    lines = stored(lines.groupBy("node", "depth").agg(F.min_by("line", "conv_id").alias("line")), "band-lines")
    sums = [F.sum(m).alias(m) for m in measures]

    if (values.agg(F.max("depth")).first()[0] or 0) >= band:
        tops = (values.join(lines, ["node", "depth"]).groupBy(F.get("line", F.lit(0)).alias("node"), level.alias("depth"))
                .agg(*sums))
        top_paths = paths.where(f"depth % {band} = 0").select("conv_id", level.alias("depth"), "node")
        completed = subtree_sums(stored(top_paths, "band-tops"), stored(tops, "band-sums"), measures, band)
        above = paths.where(f"depth % {band} = {band - 1}").select(
            "conv_id", (level + 1).alias("depth"), F.col("node").alias("above"))
        above = top_paths.join(above, ["conv_id", "depth"]).groupBy("node").agg(F.min("above").alias("above"))
        handed = completed.join(above, "node").select(
            F.col("above").alias("node"), (F.col("depth") * band - 1).alias("depth"), *measures)
        values = values.unionByName(handed)

    up = values.join(lines, ["node", "depth"]).select(F.posexplode("line").alias("place", "to"), "depth", *measures)
    return up.groupBy(F.col("to").alias("node"), (level * band + F.col("place")).alias("depth")).agg(*sums)


def with_parent(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, the conv_id of each node's parent.

    A parent may have a large share of all nodes as children. At most a thousand parents
    have more than a thousandth of them: these few are sent to all tasks, so that no task
    has to take in all children of one parent.
    """
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") > nodes.count() / _FEW_NODES
    first = nodes.join(F.broadcast(parents.where(many).drop("n_children")), "parent", "left")
    rest = first.where("parent_conv_id is null").drop("parent_conv_id")
    return first.where("parent_conv_id is not null").unionByName(
        rest.join(parents.where(~many).drop("n_children"), "parent", "left"))


def grow(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> tuple[DataFrame, DataFrame]:
    """The tree of (conv_id, turn, role, text), and where each conversation ends in it.

    ``conversations`` (conv_id) may name more conversations, which have no turns.

    The nodes have (node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_words): the smallest id and the number of conversations that begin so, the number
    of nodes right below, that of leaves in the subtree, and the words saved in it. The ends
    have (conv_id, node). ``node`` is an identifier without a meaning of its own.
    """
    found = openings(turns)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    root = ids.where("conv_id is not null").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), no_turns(),
        F.lit(None).cast("struct<a: long, b: long>").alias("parent"), F.lit(0).cast("long").alias("words"))
    found = stored(found.unionByName(root), "openings")

    nodes = found.groupBy("node", "depth", "parent", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = stored(nodes, "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")).where("node is not null")
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "nodes")

    leaf = (F.col("n_children") == 0).cast("long").alias("n_leaves")
    saved = ((F.col("n_convs") - 1) * F.col("words")).alias("saved_words")
    paths = found.select("conv_id", "depth", "node")
    sums = subtree_sums(paths, nodes.select("node", "depth", leaf, saved), ["n_leaves", "saved_words"], band)
    ends = found.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return with_parent(nodes).join(sums, ["node", "depth"]).select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"), ends


def joined_ids_sha256(ends: DataFrame) -> DataFrame:
    """(node, sha256): digest of the ids that end at each node, in ascending order, joined by commas.

    A digest has to read its text from beginning to end. Ids are joined in many tasks, by
    ranges; the task that has a node takes in only these pieces, one after another.
    """
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / _BLOCK).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    pieces = pieces.repartition("node").sortWithinPartitions("node", "range").select("node.a", "node.b", "ids")

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if (a, b) == node:
                    digest.update(b",")
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "sha256"])

    return pieces.mapInPandas(digests, "a long, b long, sha256 string").select(F.struct("a", "b").alias("node"), "sha256")
