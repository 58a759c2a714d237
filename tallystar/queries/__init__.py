"""Predefined queries over a :class:`~tallystar.sources.dataset.Dataset` folder.

Each query is a function ``(spark, data_dir, ...)`` that returns a DataFrame. Queries that write
tables put them under ``out`` (a scratch folder by default) and return the data read back from
there. The input folder is never modified.

Where a result can be expressed in SQL, a ``..._SQL`` constant after the function provides an
independent DuckDB reference implementation. The tests compare the two results.
"""
