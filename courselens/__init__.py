"""Course ratings on Spark: from raw grade and survey exports to a tiered, searchable catalog."""

__version__ = "0.1.0"
