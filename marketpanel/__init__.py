"""Country-by-year market analytics on Spark: from raw exports to a ranked market shortlist."""

__version__ = "0.1.0"
