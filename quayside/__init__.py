"""Quayside: change-record staging and bulk table loads on Spark."""

__version__ = "0.1.0"
