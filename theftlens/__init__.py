"""theftlens: Spark jobs for correcting, enriching and ranking car-theft reports.

The package is organised by what each part does:

* ``sources``   - reading tables and CSV files, typed loads, CSV sinks and raw CSV ingest.
* ``functions`` - column expressions (lenient integer cast, brand tokens, lookup parsing).
* ``operators`` - DataFrame-in, DataFrame-out building blocks (merges, enrichment,
  rankings, searches, audits, sketches).
* ``plans``     - named queries over a folder of tables, ``fn(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
