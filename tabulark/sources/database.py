"""A registered database table staged as a text run table, with a row-cap look-ahead.

``read_registered_table`` reads one allow-listed table through Spark's JDBC
source, read-only and with a statement time limit; tests and local runs pass
a Parquet extract of the same table instead. Staging turns every cell into
text (null as empty text) like a file upload, so the same profile and chart
jobs apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ROW_CAP = 100_000
MAX_ROW_CAP = 600_000
DEFAULT_TIMEOUT_SECONDS = 30
MAX_TIMEOUT_SECONDS = 120


def read_registered_table(spark: SparkSession, url: str, table: str, allowed: set[str], *,
                          timeout_seconds: int = DEFAULT_TIMEOUT_SECONDS, read_only_statement: str | None = None,
                          properties: dict[str, str] | None = None, partition_column: str | None = None,
                          lower_bound: int | None = None, upper_bound: int | None = None,
                          num_partitions: int | None = None) -> DataFrame:
    """Read one allow-listed ``schema.table`` over JDBC with a statement time limit.

    ``read_only_statement`` runs when each connection opens (for example
    ``SET SESSION CHARACTERISTICS AS TRANSACTION READ ONLY``). With a numeric
    ``partition_column`` and bounds the read is split over ``num_partitions``
    parallel queries.
    """
    if table not in allowed:
        raise ValueError(f"table {table!r} is not registered")
    if not 1 <= timeout_seconds <= MAX_TIMEOUT_SECONDS:
        raise ValueError("timeout must be between 1 and 120 seconds")
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("queryTimeout", str(timeout_seconds)).option("fetchsize", "10000"))
    if read_only_statement:
        reader = reader.option("sessionInitStatement", read_only_statement)
    if partition_column and num_partitions:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def _as_text(field: T.StructField):
    c = F.col(field.name)
    dtype = field.dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        micros = F.unix_micros(c.cast("timestamp")) % 1_000_000
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        text = F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, T.StringType):
        text = c
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("")).alias(field.name)


def stage_as_text(table: DataFrame) -> DataFrame:
    """Every cell as text, null as empty text, columns in source order.

    Timestamps read ``yyyy-MM-dd HH:mm:ss`` with a six-digit fraction only
    when it is not zero; doubles use Spark's shortest round-trip text.
    """
    return table.select(*[_as_text(f) for f in table.schema.fields])


def row_cap_check(table: DataFrame, source: str, cap: int = DEFAULT_ROW_CAP) -> DataFrame:
    """Read at most cap + 1 rows and decide whether the source fits the cap."""
    if not 1 <= cap <= MAX_ROW_CAP:
        raise ValueError("cap must be between 1 and 600,000")
    # take() reads a few partitions at a time and stops as soon as it has enough rows.
    seen = len(table.select(F.lit(1)).take(cap + 1))
    spark = table.sparkSession
    return spark.createDataFrame([(source, cap, seen, seen > cap, seen <= cap)],
                                 "source string, cap long, rows_seen long, truncated boolean, staged boolean")
