"""A bronze, silver and gold warehouse for a multi-seller marketplace, built on PySpark."""

__version__ = "0.1.0"
