"""Daily monitoring of exchange-listed real-estate funds on Apache Spark."""

__version__ = "0.1.0"
