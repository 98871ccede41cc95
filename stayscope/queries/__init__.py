"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

The folder contains the Parquet tables ``bookings``, ``booking_files``, ``booking_feed``,
``score_log`` and ``search_trials``. Queries that write files take an optional ``output``
folder, which defaults to a new one under ``spark.checkpoint.dir``.

Most modules have a companion ``*_sql`` module with reference queries in DuckDB SQL,
implemented independently of the Spark code. The tests compare their results.
"""
