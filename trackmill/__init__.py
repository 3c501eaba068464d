"""Cleaning, quality reports, artist graphs and popularity statistics for music catalogues, on Spark."""

__version__ = "0.1.0"
