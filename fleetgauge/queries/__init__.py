"""Predefined reports and jobs over a directory of exported tables, each a function of ``(spark, data_dir)``.

Jobs that persist output write to a new store under ``spark.checkpoint.dir`` and never modify their input.
Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used as the reference in tests.
"""
