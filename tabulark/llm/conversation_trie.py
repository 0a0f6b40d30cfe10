"""The trie of all beginnings of conversations, with totals of every subtree.

A node is a distinct sequence of first turns; conversations that begin alike share their
nodes. What a cache of prompt prefixes saves can be read off the trie.

Totals are rolled up in bands of HEIGHT depths. A node sends its own values to its
ancestors inside the band only. The tops of all bands form a smaller trie, whose totals
are found in the same way; each completed top then goes to the nodes above it in the band
before. So a conversation of n turns takes log n rounds to the base of HEIGHT, and no
node is copied more than HEIGHT times in a round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.llm.common import text_session, written
from tabulark.operators.ordinals import with_positions, with_running_total

HEIGHT = 16


@dataclass(frozen=True)
class Trie:
    """``nodes`` has a row for each node, ``ends`` the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _number(*parts: Column) -> Column:
    """96 bits of hash as a number; sums of up to two billion of them fit into a decimal."""
    high, low = F.xxhash64(F.lit(0), *parts), F.xxhash64(F.lit(1), *parts)
    return high.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + low.bitwiseAND(F.lit((1 << 32) - 1)).cast("decimal(10,0)")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, depth, node and n_bytes (of the last text) of every beginning of each conversation.

    ``node`` adds up hashes of depth, role and text, so equal beginnings have equal nodes;
    texts themselves are read once and not moved.
    """
    text = F.coalesce("text", F.lit(""))
    content = [F.xxhash64(F.lit(k), F.coalesce("role", F.lit("")), text).alias(f"h{k}") for k in (0, 1)]
    cells = turns.select("conv_id", "turn", *content, F.octet_length(text).cast("long").alias("n_bytes"))
    placed = with_positions(cells, [F.col("turn").asc_nulls_first(), "h0", "h1"], ["conv_id"], "depth")
    weighed = placed.select("conv_id", "depth", "n_bytes", _number(F.col("depth"), F.col("h0"), F.col("h1")).alias("weight"))
    summed = with_running_total(weighed, ["depth"], "weight", ["conv_id"], "before")
    node = (F.col("before") + F.col("weight")).cast("decimal(38,0)")
    tops = conversations.select("conv_id").distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("decimal(38,0)").alias("node"), F.lit(0).cast("long").alias("n_bytes"))
    return tops.unionByName(summed.select("conv_id", "depth", node.alias("node"), "n_bytes"))


def ancestors(rows: DataFrame, height: int) -> DataFrame:
    """node, depth and ``above``: its ancestors in the band of its parent, highest first."""
    depth, band = F.col("depth"), F.floor(F.col("depth") / height).cast("long")
    # The top of a band ends the band before it too.
    bands = F.when((depth % height == 0) & (depth > 0), F.array(band - 1, band)).otherwise(F.array(band))
    path = F.sort_array(F.collect_list(F.struct("depth", "node")))["node"]
    paths = rows.select("conv_id", "depth", "node", F.explode(bands).alias("band")).groupBy("conv_id", "band").agg(path.alias("path"))
    below = paths.select("path", F.col("band"), F.posexplode("path").alias("at", "node")).where("at > 0")
    links = below.groupBy("node").agg(F.first(F.slice("path", F.lit(1), F.col("at"))).alias("above"), F.first(F.col("band") * height + F.col("at")).alias("depth"))
    none = F.array().cast("array<decimal(38,0)>")
    return links.unionByName(rows.where("depth = 0").select("node", none.alias("above"), "depth").distinct())


def _sent(rows: DataFrame, to: Column, values: list[str]) -> DataFrame:
    return rows.select(F.explode(to).alias("node"), *values).groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


def subtree_totals(rows: DataFrame, links: DataFrame, own: DataFrame, height: int) -> DataFrame:
    """node and the sums of all other columns of ``own`` over its subtree, itself included.

    ``rows`` are conv_id, depth and node of every beginning, ``links`` their ``ancestors``.
    """
    values = [c for c in own.columns if c != "node"]
    valued = links.join(own, "node")
    in_band = F.when(F.col("depth") % height == 0, F.array("node")).otherwise(F.concat("above", F.array("node")))
    inside = written(_sent(valued, in_band, values), "band-totals")
    if rows.agg(F.max("depth")).first()[0] < height:
        return inside
    tops = rows.where(F.col("depth") % height == 0).withColumn("depth", (F.col("depth") / height).cast("long"))
    top_links = written(ancestors(tops, height), "band-tops")
    completed = subtree_totals(tops, top_links, inside.join(top_links.select("node"), "node"), height)
    passed = _sent(links.where("depth > 0").join(completed, "node"), F.col("above"), values)
    return written(inside.unionByName(passed).groupBy("node").agg(*[F.sum(v).alias(v) for v in values]), "subtree-totals")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    nodes: node, conv_id (smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves and saved_tokens (repeated UTF-8 bytes of last texts), both over
    the subtree. ends: conv_id and its node.

    ``conversations`` (conv_id) may name conversations without turns; they end at the
    root. Turns without number come first, equal numbers in a fixed order. Null roles and
    texts count as empty; other columns are left out. No conversations give no nodes.
    """
    text_session(turns.sparkSession)
    rows = written(prefixes(turns, turns if conversations is None else conversations), "prefixes")
    if rows.isEmpty():
        empty = rows.select("node", "conv_id", "depth", *[F.lit(0).cast("long").alias(c) for c in ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")])
        return Trie(empty, rows.select("conv_id", "node"))
    links = written(ancestors(rows, height), "ancestors")
    members = rows.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"))
    children = links.where("depth > 0").groupBy(F.element_at("above", -1).alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(members.join(links.select("node", "depth", F.element_at(F.when(F.size("above") > 0, F.col("above")), -1).alias("parent")), "node")
                    .join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"))
    totals = subtree_totals(rows, links, own, height)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, "node").join(parents, "parent", "left").select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    ends = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    return Trie(found, ends)
