"""Predefined queries over a directory of the stored tables described in ``wakeline.schema``.

Each query takes ``(spark, tables_dir)`` and returns a DataFrame. Queries that persist results write
to a new subdirectory of the cluster's shared directory; to choose the output location, call the
underlying job in ``wakeline.plans`` or ``wakeline.streaming``.

The ``*_sql`` modules contain equivalent DuckDB SQL, and the tests compare the two sets of results.
"""
