"""House-listing analytics on Spark: ingest and clean adverts, and model asking prices."""

__version__ = "0.2.0"
