"""Order analytics on Spark using a medallion architecture (Bronze, Silver and Gold layers)."""

__version__ = "0.1.0"
