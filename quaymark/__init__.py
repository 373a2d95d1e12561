"""Order-fulfilment analytics on Spark: from a raw CSV export to a star schema and its KPIs."""

__version__ = "0.1.0"
