"""Complete jobs over a folder of input tables (``<dir>/<table>.parquet``)."""
