"""Jobs over an archive folder.

Each public function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds the archive's
tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that publish datasets write them under
a fresh folder below the session's shared ``spark.checkpoint.dir`` and return what they wrote,
read back.
"""
