"""Header rules applied to the headers of many uploaded datasets at once.

Input is a long table of headers (dataset_id, position, header). Every rule
is a column expression or a per-dataset aggregation; the alias table of
business roles is a fixed list of a few dozen names and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import canonical_name_col, display_label_col, is_sensitive_col, normalized_name_col

# Business roles: canonical column-name aliases in preference order, and the
# kind a profiled column must have to take the role.
ROLE_ALIASES = {
    "sales": ("num", ("net_sales", "sale_excl_vat", "sales_excl_vat", "excl_vat", "revenue_excl_vat",
                      "total_net_sales", "total_sales", "sales", "revenue", "gross_sales")),
    "profit": ("num", ("gross_profit", "net_profit", "profit", "margin")),
    "cost": ("num", ("cost", "cogs", "cost_of_goods_sold", "total_cost")),
    "quantity": ("num", ("quantity", "qty", "units", "unit_quantity", "volume")),
    "location": ("cat", ("store_name", "site_name", "store", "site", "location_name", "location")),
    "time": ("time", ("sale_date", "sales_date", "transaction_date", "order_date", "date", "event_date")),
}


def role_aliases(spark: SparkSession) -> DataFrame:
    """(role, alias, rank, kind): the alias list as a small table."""
    rows = [(role, alias, rank, kind) for role, (kind, aliases) in ROLE_ALIASES.items()
            for rank, alias in enumerate(aliases, start=1)]
    return spark.createDataFrame(rows, "role string, alias string, rank int, kind string")


def sensitive_headers(headers: DataFrame) -> DataFrame:
    h = F.col("header")
    return headers.select("dataset_id", "position", "header", normalized_name_col(h).alias("normalized"),
                          is_sensitive_col(h).alias("sensitive"))


def canonical_headers(headers: DataFrame) -> DataFrame:
    return headers.where(F.col("header").isNotNull()).select(
        "dataset_id", "position", "header", canonical_name_col(F.col("header")).alias("canonical"))


def display_labels(headers: DataFrame) -> DataFrame:
    return headers.where(F.col("header").isNotNull()).select(
        "dataset_id", "position", "header", display_label_col(F.col("header")).alias("label"))


def header_validation(headers: DataFrame) -> DataFrame:
    """Per dataset: header, blank, duplicate and case-duplicate counts, and validity.

    A header is a duplicate when the same stripped text, blank or not, occurs
    at a lower position. The earliest position of each text is found by grouping on
    (dataset, text), so a dataset with very many headers is not sorted in
    one task.
    """
    stripped = F.regexp_replace(F.coalesce(F.col("header"), F.lit("")), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    h = headers.select("dataset_id", "position", stripped.alias("text"))
    blank = F.col("text") == ""
    exact = h.groupBy("dataset_id", "text").agg(F.count(F.lit(1)).alias("n"))
    exact = exact.groupBy("dataset_id").agg(F.sum(F.col("n") - 1).alias("duplicate_count"))
    folded = h.groupBy("dataset_id", F.lower("text").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    folded = folded.groupBy("dataset_id").agg(F.sum(F.col("n") - 1).alias("folded_dups"))
    counts = h.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("header_count"),
                                         F.sum(F.when(blank, 1).otherwise(0)).alias("blank_count"))
    out = counts.join(exact, "dataset_id", "left").join(folded, "dataset_id", "left")
    dup = F.coalesce(F.col("duplicate_count"), F.lit(0))
    case_dup = F.coalesce(F.col("folded_dups"), F.lit(0)) - dup
    return out.select(
        "dataset_id", F.col("header_count").cast("int"), F.col("blank_count").cast("int"),
        dup.cast("int").alias("duplicate_count"), case_dup.cast("int").alias("case_duplicate_count"),
        ((F.col("header_count") >= 2) & (F.col("blank_count") == 0) & (dup == 0)).alias("valid"))


def header_roles(headers: DataFrame) -> DataFrame:
    """(dataset_id, position, role, rank) for headers whose canonical name is a role alias."""
    aliases = F.broadcast(role_aliases(headers.sparkSession))
    canon = canonical_headers(headers)
    return canon.join(aliases, canon["canonical"] == aliases["alias"]).select("dataset_id", "position", "role", "rank")


def header_audit(headers: DataFrame) -> DataFrame:
    """Per dataset: validity, personal-data count, roles offered and overview readiness."""
    valid = header_validation(headers).select("dataset_id", "valid")
    base = headers.groupBy("dataset_id").agg(
        F.min("source_type").alias("source_type"),
        F.sum(F.when(is_sensitive_col(F.col("header")), 1).otherwise(0)).cast("int").alias("sensitive_count"))
    roles = header_roles(headers).groupBy("dataset_id").agg(F.sort_array(F.collect_set("role")).alias("roles"))
    out = base.join(valid, "dataset_id", "left").join(roles, "dataset_id", "left")
    roles_col = F.coalesce(F.col("roles"), F.array().cast("array<string>"))
    ready = F.col("valid") & F.array_contains(roles_col, "sales") & F.array_contains(roles_col, "time")
    return out.select("dataset_id", "source_type", "valid", "sensitive_count", roles_col.alias("roles"),
                      ready.alias("overview_ready"))


def role_catalog(profile: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(role, column, rank) for profiled columns whose canonical name and kind match a role alias.

    ``keys`` name the table each column belongs to when the profile covers several.
    """
    aliases = F.broadcast(role_aliases(profile.sparkSession).withColumnRenamed("kind", "role_kind"))
    canon = profile.select(*keys, "column", "kind", "position", canonical_name_col(F.col("column")).alias("canonical"))
    matched = canon.join(aliases, (canon["canonical"] == aliases["alias"]) & (canon["kind"] == aliases["role_kind"]))
    return matched.select(*keys, "role", "column", "rank", "position")


def first_per_role(roles: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    w = Window.partitionBy(*keys, "role").orderBy("rank", "position")
    return roles.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1).drop("__n")
