"""Sources and sinks: the archive tables, raw text files, and Avro/Parquet datasets."""
