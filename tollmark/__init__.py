"""Reports, exports, streams and models for a toll and parking tag business, built on PySpark."""

__version__ = "0.1.0"
