"""End-to-end jobs: each reads its tables from a folder and returns a DataFrame.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the
input tables as ``<name>.parquet``. Jobs that also write tables put them below
``spark.checkpoint.dir`` unless an output folder is given.
"""
