"""landfall: batch and streaming ETL jobs on Spark DataFrames.

The package loads landed text files, paged API responses and warehouse
tables into typed tables, keeps audit and extract ledgers, and builds
reports over them.  Every job is a plain function over DataFrames; Spark
plans and runs the work.

Layout:

* ``functions`` -- column expressions (field splitting, strict integers,
  label normalisation, UTC formatting, JSON page parsing).
* ``operators`` -- reusable relational building blocks (latest row per key,
  exact global row numbers, connected components, k-means, ...).
* ``sources`` / ``sinks`` -- reading and writing tables and files, including
  safe table replacement and a paged-API data source.
* ``plans`` -- the jobs and reports, one module per data domain.
* ``streaming`` -- Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
