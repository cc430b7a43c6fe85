"""Where data comes from: the Parquet lake and the store of delivered archives."""
