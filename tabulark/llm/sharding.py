"""Shards of near-equal size by a consistent-hash ring with bounded loads.

Each shard has many virtual nodes on a ring. A document's id gives its place on
the ring, and the next node clockwise its shard; where that shard is full, it goes
on clockwise to the next one with room. No shard takes more than ``slack`` above
its equal part, and adding a shard moves little else than what it takes over.

The ring is cut into ARCS arcs, and the documents of an arc into classes by the
power of two of their size. These cells, a fixed number however large the table
is, are placed one after the other, the largest documents first, so small ones
fill the gaps. A cell that outgrows the room of a shard overflows in part: its rows
are split by a hash of their place in the table, which also splits repeated ids.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulark.llm.common import written

ARC_BITS = 12
NODES = 128
SLACK = 0.0002
#: A slot number is counted within groups of about so many rows.
ROWS_A_GROUP = 50_000


def ring(shards: int, nodes: int = NODES) -> list[tuple[float, int]]:
    """Places (0 to 1) and shards of all virtual nodes, clockwise."""
    place = lambda s, k: int.from_bytes(hashlib.blake2b(f"{s}/{k}".encode(), digest_size=8).digest()) / 2**64
    return sorted((place(s, k), s) for s in range(shards) for k in range(nodes))


def place_cells(cells: list[tuple[int, int, int, int]], shards: int, slack: float = SLACK) -> list[tuple[int, int, int, float, float]]:
    """Shards of the cells (size class, arc, bytes, rows) as (size class, arc, shard, from, to).

    ``from`` and ``to`` are the part of a cell's rows, of 0 to 1, that goes there.
    """
    nodes = ring(shards)
    places = [p for p, _ in nodes]
    most = sum(c[2] for c in cells) / shards * (1 + slack)
    load = [0.0] * shards
    out = []
    for kind, arc, size, rows in sorted(cells, key=lambda c: (-c[0], c[1])):
        at, clockwise = bisect_left(places, arc / (1 << ARC_BITS)), {}
        for k in range(len(nodes)):
            clockwise.setdefault(nodes[(at + k) % len(nodes)][1])
            if len(clockwise) == shards:
                break
        if rows == 1 or size <= most / 256:
            shard = next((s for s in clockwise if load[s] + size <= most), None)
            shard = min(clockwise, key=lambda s: load[s]) if shard is None else shard
            load[shard] += size
            out.append((kind, arc, shard, 0.0, 1.0))
            continue
        done = 0.0
        for shard in clockwise:
            part = min(size - done, max(0.0, most - load[shard]))
            if part > 0:
                load[shard] += part
                out.append((kind, arc, shard, done / size, (done + part) / size))
                done += part
            if done >= size * (1 - 1e-12):
                break
        out[-1] = (*out[-1][:4], 1.0)
    return out


def size_in_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; 1 for null."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _cell(doc_id: Column, size: Column, part: Column) -> dict[str, Column]:
    """The cell of a row; rows without an id are spread over the ring by their place in the table."""
    place = F.when(doc_id.isNull(), F.xxhash64(part)).otherwise(F.xxhash64(doc_id))
    return {"kind": F.floor(F.log2(size)).cast("int"), "arc": F.shiftrightunsigned(place, 64 - ARC_BITS).cast("int")}


def plan(rows: DataFrame, shards: int) -> DataFrame:
    """Where the cells of ``rows`` (doc_id, size, part) go: kind, arc, shard, from, to. At most 64 * 2**ARC_BITS cells."""
    cells = rows.select("size", *(c.alias(n) for n, c in _cell(F.col("doc_id"), F.col("size"), F.col("part")).items())).groupBy("kind", "arc").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    placed = place_cells([tuple(r) for r in cells.select("kind", "arc", "size", "rows").collect()], shards)
    spark: SparkSession = rows.sparkSession
    return spark.createDataFrame(placed, "kind int, arc int, shard int, from double, to double")


def assign(rows: DataFrame, places: DataFrame, doc_id: Column, size: Column, part: Column) -> DataFrame:
    """Add ``shard`` to ``rows``; ``part`` (0 to 1) splits the rows of an overflowing cell."""
    names = {"kind": "__kind", "arc": "__arc"}
    cells = rows.withColumn("__part", part)
    cells = cells.withColumns({names[n]: c for n, c in _cell(doc_id, size, F.col("__part")).items()})
    to = F.broadcast(places.select(F.col("kind").alias("k"), F.col("arc").alias("a"), F.col("shard"), "from", "to"))
    inside = (F.col("__part") >= F.col("from")) & (F.col("__part") < F.col("to"))
    return cells.join(to, (F.col("__kind") == F.col("k")) & (F.col("__arc") == F.col("a")) & inside).drop("__kind", "__arc", "__part", "k", "a", "from", "to")


def row_part() -> Column:
    """A number from 0 to 1, below 1, for each row by its place in the table."""
    return F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 52)) / float(1 << 52)


def shard_index(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs`` (doc_id, text).

    Slots count the rows of a shard from 0 without gaps. Null and repeated ids are
    spread like any others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), size_in_bytes(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), row_part().alias("part")), "shard-rows")
    groups = max(1, rows.count() // (shards * ROWS_A_GROUP))
    sharded = assign(rows, plan(rows, shards), F.col("doc_id"), F.col("size"), F.col("part")).withColumn("group", F.floor(F.col("part") * groups).cast("int"))
    sharded = written(sharded, "shard-places")
    counts = sharded.groupBy("shard", "group").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "group").orderBy("part", "doc_id", "text_crc32"))
    return sharded.withColumn("place", inside).join(offsets, ["shard", "group"]).select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))


def sharded_rows(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with their columns in order and ``shard`` after them."""
    row = F.struct(*(docs[c].alias(f"c{k}") for k, c in enumerate(docs.columns)))
    rows = docs.select(docs["doc_id"].alias("id"), size_in_bytes(docs["text"]).alias("size"), row_part().alias("part"), row.alias("row"))
    placed = assign(rows, plan(rows.select(F.col("id").alias("doc_id"), "size", "part"), shards), F.col("id"), F.col("size"), F.col("part"))
    return placed.select(*(F.col(f"row.c{k}").alias(c) for k, c in enumerate(docs.columns)), F.col("shard").alias("shard"))
