"""Card-payment risk analytics on Apache Spark: ingest, clean, featurise, train, score, monitor."""

__version__ = "0.1.0"
