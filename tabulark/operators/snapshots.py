"""Chart snapshot table: merge saves into one current row per artifact; content fingerprints.

A few artifacts are saved far more often than the rest, so nothing here
groups one artifact's saves into a single task: saves are numbered in
(artifact, revision, arrival, save) order with distributed positions, each
save meets its predecessor through an equi-join on position (a uniform key),
and everything per artifact is a plain aggregation with map-side partial
aggregation.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import field
from ..session import path_exists
from .ordinals import with_positions

SNAPSHOT_FIELDS = ("report_id", "request_id", "revision", "artifact_hash", "dataset_hash", "title", "payload")
SAVE_ORDER = ("artifact_id", "revision", "received_at", "save_id")


def snapshot_from_saves(saves: DataFrame) -> DataFrame:
    """One row per artifact: the newest save's fields plus save, write and change bookkeeping.

    Saves with the same save_id are one save. The newest save is the last in
    (revision, received_at, save_id) order; writes counts saves whose hash
    differs from the previous save's; changed_save_id is the first save of
    the final run carrying the newest hash.
    """
    once = saves.dropDuplicates(["save_id"])
    ordered = with_positions(once, [F.col(c).asc() for c in SAVE_ORDER], name="__pos")
    previous = ordered.select((F.col("__pos") + 1).alias("__pos"), F.col("artifact_id").alias("__prev_artifact"),
                              F.col("artifact_hash").alias("__prev_hash"))
    paired = ordered.join(previous, "__pos", "left")
    change = (F.col("__prev_artifact").isNull() | (F.col("__prev_artifact") != F.col("artifact_id"))
              | (F.col("__prev_hash") != F.col("artifact_hash")))
    paired = paired.withColumn("__change", change)
    newest = F.max_by(F.struct(*SNAPSHOT_FIELDS), F.col("__pos"))
    out = paired.groupBy("artifact_id").agg(
        newest.alias("__w"),
        F.count(F.lit(1)).alias("saves"),
        F.sum(F.col("__change").cast("long")).alias("writes"),
        F.max_by("save_id", F.when(F.col("__change"), F.col("__pos"))).alias("changed_save_id"),
        F.min("saved_at").alias("first_saved_at"),
    )
    return out.select("artifact_id", *[F.col(f"__w.{f}").alias(f) for f in SNAPSHOT_FIELDS],
                      "saves", "writes", "changed_save_id", "first_saved_at")


def write_version(df: DataFrame, table_dir: str, version: int) -> DataFrame:
    """Write one table version and list it once it is complete; readers see listed versions only."""
    path = f"{table_dir}/data/{version}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    spark = df.sparkSession
    spark.createDataFrame([(version, path)], "version long, path string").coalesce(1).write.mode("append").parquet(
        f"{table_dir}/versions")
    return spark.read.parquet(path)


def read_latest_version(spark, table_dir: str) -> DataFrame:
    """The newest complete version of the table."""
    return spark.read.parquet(spark.read.parquet(f"{table_dir}/versions").agg(F.max_by("path", "version")).first()[0])


def merge_snapshots(table_dir: str, snapshot: DataFrame) -> DataFrame:
    """Merge current rows of artifacts into the lasting table and return its newest version.

    A stored row stays as it is when the artifact has no new save. A version is written
    only if some row is new or has changed, and is listed once it is complete.
    """
    spark = snapshot.sparkSession
    if not path_exists(spark, f"{table_dir}/versions"):
        return write_version(snapshot, table_dir, 1)
    held = read_latest_version(spark, table_dir)
    known = held.select("artifact_id", "saves", "changed_save_id")
    fresh = snapshot.join(known, ["artifact_id", "saves", "changed_save_id"], "left_anti").checkpoint()
    if fresh.isEmpty():
        return held
    version = spark.read.parquet(f"{table_dir}/versions").agg(F.max("version")).first()[0] + 1
    return write_version(held.join(fresh, "artifact_id", "left_anti").unionByName(fresh), table_dir, version)


def newest_saves(saves: DataFrame, keys: Sequence[str] = ("artifact_id",)) -> DataFrame:
    """The newest save of each key, by revision, then arrival, then save_id."""
    fields = [f for f in ("received_at", "save_id", *SNAPSHOT_FIELDS) if f not in keys]
    newest = F.max_by(F.struct(*fields), F.struct("revision", "received_at", "save_id"))
    return saves.groupBy(*keys).agg(newest.alias("__n")).select(*keys, "__n.*")


def merge_newest(table: DataFrame, arrived: DataFrame) -> DataFrame:
    """The snapshot table after newer saves took the place of older ones.

    ``arrived`` holds one save for each artifact. A row whose hash stays keeps its
    stored title and payload. ``change`` tells what the merge did to each row:
    inserted, replaced, unchanged, or null for artifacts without an arrived save.
    """
    held = table.select("artifact_id", F.struct(*[c for c in table.columns if c not in ("artifact_id", "change")]).alias("old"))
    came = arrived.select("artifact_id", F.struct(*[c for c in arrived.columns if c != "artifact_id"]).alias("new"))

    def age(save: str) -> Column:
        return F.struct(*[F.col(f"{save}.{c}") for c in ("revision", "received_at", "save_id")])

    newer = F.col("new").isNotNull() & (F.col("old").isNull() | (age("new") > age("old")))
    same = F.col("old.artifact_hash").eqNullSafe(F.col("new.artifact_hash")) & F.col("old").isNotNull()
    change = (F.when(F.col("new").isNull(), None).when(F.col("old").isNull(), "inserted")
              .when(newer & ~same, "replaced").otherwise("unchanged"))

    def kept(field: str) -> Column:
        take = newer & ~same if field in ("title", "payload") else newer
        return F.when(take, F.col(f"new.{field}")).otherwise(F.col(f"old.{field}")).alias(field)

    fields = [c for c in arrived.columns if c != "artifact_id"]
    return held.join(came, "artifact_id", "full").select("artifact_id", *[kept(c) for c in fields], change.alias("change"))


def latest_per_key(log: DataFrame, key: Sequence[str], epoch: str = "epoch") -> DataFrame:
    """Rows of an append-only update log, keeping the newest epoch's row per key."""
    cols = [c for c in log.columns if c not in (*key, epoch)]
    newest = F.max_by(F.struct(*cols), F.col(epoch))
    return log.groupBy(*key).agg(newest.alias("__n")).select(*key, *[F.col(f"__n.{c}").alias(c) for c in cols])


def _cell_text(c: str) -> F.Column:
    """Unambiguous text of one cell: N for null, else the length, a colon and the text."""
    col = field(c).cast("string")
    return F.when(col.isNull(), F.lit("N")).otherwise(F.concat(F.length(col).cast("string"), F.lit(":"), col))


def fingerprint(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Order-independent content hash: row_count, column_count and 64 hex digits.

    Each row is reduced to two independent 64-bit hashes of its unambiguous
    text; their sums over all rows (exact decimals) and the row count are
    hashed with SHA-256. Reordering or repartitioning rows changes none of the
    sums; repeated rows add twice.
    """
    text = F.concat_ws("|", *[_cell_text(c) for c in columns])
    h1 = F.xxhash64(F.lit("first"), text).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), text).cast("decimal(38,0)")
    agg = table.agg(F.count(F.lit(1)).alias("row_count"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2"))
    digest = F.sha2(F.concat_ws("/", F.col("row_count").cast("string"), F.lit(str(len(columns))),
                                F.coalesce(F.col("s1"), F.lit(0)).cast("string"),
                                F.coalesce(F.col("s2"), F.lit(0)).cast("string")), 256)
    return agg.select("row_count", F.lit(len(columns)).alias("column_count"), digest.alias("fingerprint"))
