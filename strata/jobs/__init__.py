"""Jobs over a folder of directory tables.

Each function takes a SparkSession and the folder holding the tables (one
Parquet file or folder per table, `<name>.parquet`) and returns a DataFrame.
Jobs that write tables put them in a fresh folder under the session's shared
folder (`spark.checkpoint.dir`). Where a job's result can be stated in SQL, the
SQL sits beside it as a constant named for what it computes; it runs on DuckDB
over the same tables and serves as an independent check.
"""
