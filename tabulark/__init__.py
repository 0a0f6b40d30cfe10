"""tabulark: profiling, validated charts and safe exploration of business tables on Spark.

Modules:

* ``functions`` — column expressions: reading text cells as numbers and dates, column-name rules,
  display formats;
* ``sources`` — staging tables with row ordinals, uploaded CSV/XLSX files, large text exports,
  registered database tables;
* ``operators`` — distributed positions, value histogram and profiles, filters, charts, explorer,
  header audit, snapshots, approximate profiles;
* ``plans`` — the standard jobs, each ``(spark, folder) -> DataFrame``;
* ``streaming`` — restartable Structured Streaming jobs.
"""

__version__ = "0.1.0"
