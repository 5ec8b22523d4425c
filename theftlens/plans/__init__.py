"""Named queries over a folder of tables.

Every public function here takes ``(spark, data_dir)`` (plus optional parameters with
defaults), reads the tables it needs from ``data_dir`` and returns a DataFrame.  Where
a query's result can be stated in plain SQL, the module keeps that SQL beside the query
as a ``*_SQL`` constant (DuckDB dialect, tables as views under their own names); the
tests compare the two.
"""
