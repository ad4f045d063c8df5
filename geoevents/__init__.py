"""geoevents: Spark-native analytics for located, timestamped event reports.

The library tags points with the polygons that contain them, counts events by
region, keyword and time period, reports the events inside a date range and a
bounding box, reads and writes CSV, Parquet and shapefiles, trains an arrest
classifier from report texts, and runs the same jobs over streams.

Everything is expressed with DataFrames, Spark SQL and ``pyspark.ml`` so that
Catalyst plans the work and executors do it; no step funnels whole tables
through the driver.
"""

__version__ = "0.1.0"
