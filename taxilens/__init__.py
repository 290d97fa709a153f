"""taxilens: taxi trip analytics on Apache Spark.

Batch and streaming jobs over trip records: a geofence and cleaning step,
district, distance and calendar features, the demand reports built on them,
point-and-hour lookups, data-quality audits, sketches and small models.
Every job is a function from DataFrames to a DataFrame, built from Spark's
native expressions so that Catalyst can push filters into the scan, prune
columns and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
