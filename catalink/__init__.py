"""catalink: entity resolution for two product catalogues on Apache Spark.

The package links the records of a technology catalogue (source A) with the
records of a seller-listing catalogue (source B), compares the linkers, and
merges both sources into one master catalogue.  Every operator takes and
returns Spark DataFrames, so the work is planned by Catalyst and runs on the
cluster; Python code inside tasks is limited to Arrow-batched NumPy kernels.

Sub-packages
------------
sources    reading and writing tables (Parquet, CSV) with declared schemas
functions  column expressions: missing tokens, URL domains, texts, vectors
operators  DataFrame -> DataFrame building blocks (matching, evaluation, ...)
streaming  Structured Streaming jobs over the listing change feed
plans      complete jobs over a folder of input tables
"""

__version__ = "0.1.0"
