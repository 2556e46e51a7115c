"""almanac: turn raw archives of daily weather observations into analysis-ready tables on Spark.

The library decodes fixed-width observation files from declarative layouts, validates every file
and reports what it rejected, normalises units and precision, merges eras with different columns
into one schema, and publishes Avro or Parquet datasets.  Everything runs as DataFrame plans, so the
same code serves a laptop and a cluster.
"""

__version__ = "0.1.0"
