"""Read-only queries. Each takes a SparkSession and a dataset location and returns a DataFrame."""
