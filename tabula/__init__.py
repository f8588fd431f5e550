"""tabula: supervised learning on tables, written on the Spark DataFrame API.

The package reads flat and nested tables, builds features and labels, makes
repeatable splits, fits and stores linear and logistic regression models, and
returns their weights, metrics and predictions as ordinary DataFrames.

Layout:
  sources    declared schemas, table reads, the table and model store
  functions  column helpers (hash buckets, calendar fields, grades)
  operators  dataset preparation, model fitting and scoring, metrics, analysis
  plans      the end-to-end jobs for sessions, taxi fares, tournaments and bikes
  streaming  incremental jobs over arriving session shards
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
