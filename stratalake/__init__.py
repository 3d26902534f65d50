"""stratalake: a bronze/silver/gold lakehouse pipeline built on Spark DataFrames.

The package lands paged API extracts as JSON-array files, validates each load
against a record contract, cleans it into a country-partitioned silver table,
counts it into a gold table, and runs a legacy enrichment chain (users,
subscriptions, credit cards and movie votes) into dated marts.  Every step is
a DataFrame transformation planned by Catalyst; I/O happens only at the ends.

Layout:

- ``functions``: Column -> Column expressions (text cleaning, coordinates,
  JSON fields, plan rules, time arithmetic).
- ``operators``: DataFrame -> DataFrame building blocks (file assignment,
  latest-per-key, history, rollups, top-k, connected components, sketches).
- ``sources`` / ``sinks``: file scans, the paged API data source, landing
  writer and table writers.
- ``quality``: the record contract and the load validation.
- ``plans``: the pipelines and reports, each runnable from a tables folder.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``query``: SQL over named layers.
- ``ml``: the brewery-type classifier.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
