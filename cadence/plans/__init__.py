"""The jobs.

Each module holds DataFrame-level builders (pure transforms), job functions
of ``(spark, data_dir)`` that read the input tables and run a builder, and,
where the result can be stated in SQL, a DuckDB SQL text of the same result
that the test-suite compares against.
"""
