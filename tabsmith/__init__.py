"""tabsmith: automated analysis of tabular data on Spark.

Given one or more tables and an optional target column, tabsmith infers column
roles, joins, cleans and profiles the data, ranks features, fits and compares
models, mines association rules, forecasts many series at once, flags anomalies
and explains predictions.  Every result is a Spark DataFrame and the work runs
as Spark SQL, MLlib and Arrow-batched pandas stages, so the same code serves a
laptop sample and a cluster-sized table.

Layout:

* ``sources``   -- readers and writers (Parquet, CSV, workbooks, reports)
* ``functions`` -- column expressions shared by operators (hash splits, moments)
* ``operators`` -- DataFrame -> DataFrame building blocks, one module per area
* ``plans``     -- named jobs that read tables from a folder and compose operators
* ``streaming`` -- Structured Streaming versions of row-local and windowed jobs
"""

from tabsmith.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
