"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write tables also accept an ``output_dir``. If it is omitted, they write to temporary
storage that is deleted when the application exits.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query holds the
DuckDB equivalent. It serves as a concise, exact specification, and the tests compare the two.
"""
