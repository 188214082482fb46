"""End-to-end jobs. Each takes a Spark session and a folder holding the
Parquet tables (``train_pairs.parquet``, ``dev_pairs.parquet`` …) and returns
a DataFrame; jobs that write files put them below ``spark.checkpoint.dir``."""
