"""bloomline: a Spark-native pipeline for labelled measurement tables.

The library takes labelled rows from raw sources (CSV exports, a JDBC
staging table, Parquet lakes) through cleaning and encoding, trains a
small ReLU classifier by synchronous data-parallel Adam on Spark
executors, scores tables and request logs (batch and streaming), and
tracks the accuracy that decides which model version serves.

Subpackages:
  sources    readers and writers (CSV, JDBC, Parquet)
  functions  column expressions (number parsing, network maths, JSON requests)
  operators  DataFrame -> DataFrame building blocks
  plans      whole jobs and reports over a folder of tables
  streaming  Structured Streaming jobs
"""

__version__ = "0.1.0"
