"""tabulon: typed, summarised tables from raw survey rows, rating feeds and broker messages.

The library is a set of plain functions from Spark DataFrames to DataFrames:

* ``tabulon.sources``   readers for delivered text and tables, and publishing sinks
* ``tabulon.functions`` column expressions (field parsing, epochs, address normalisation)
* ``tabulon.operators`` reusable relational building blocks (profiling, joins, ranking, graphs)
* ``tabulon.plans``     the jobs a data team runs over the plot survey, the ratings feed,
  the movie catalog and the broker topic; each takes ``(spark, data_dir)``
* ``tabulon.streaming`` Structured Streaming versions of the ingest and counting jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
