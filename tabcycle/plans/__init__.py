"""Jobs and reports for each dataset, composed from the operators.

A job takes its input and a `Workspace`, and can be rerun on the same workspace. Functions that
take `(spark, data_dir)` read the Parquet tables in that directory and, if they persist anything,
use a new temporary workspace.
"""
