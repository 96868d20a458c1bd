"""Martwright turns a retail chain's CSV feeds into a tested star schema on Spark."""

__version__ = "0.1.0"
