"""The jobs of the workload, each a function of ``(spark, data_dir)`` returning a DataFrame:
plot survey profiling and validation, ratings feed typing and analysis, catalog
maintenance, broker message analysis, models and similarity search. The ``*_sql`` modules
hold DuckDB statements of the expected results, used by the tests."""
