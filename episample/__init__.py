"""episample: case-weighted, rule-driven sampling of dated, geolocated genome records on Spark.

The library is a set of ``DataFrame -> DataFrame`` steps (``operators``), column
expressions (``functions``), readers and writers (``sources``), end-to-end jobs over a
folder of tables (``plans``) and incremental jobs (``streaming``).
"""

__version__ = "0.1.0"
