"""Predefined queries over a study's data directory, each a function taking ``(spark, data_dir)``.

The directory holds the Parquet tables listed in the README. A query that runs a full job writes its
outputs to a new directory under ``spark.checkpoint.dir``. Each module has a ``_sql`` counterpart
with equivalent DuckDB SQL, and the tests compare their results.
"""
