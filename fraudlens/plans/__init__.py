"""Named jobs. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame."""
