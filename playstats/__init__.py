"""Listening analytics on Spark.

Cleans a track catalog and a table of plays, builds a star schema with an
incrementally maintained fact table and a type-2 tier history, computes
artist, genre, tier, track and user marts, dashboard metrics per saved filter
selection, exploratory profiles, data-quality checks and a churn model.

Every transform is a function from DataFrames to a DataFrame; reads and writes
stay at the edges (``playstats.sources``), and whole jobs that read a data
folder live in ``playstats.plans``.
"""

__version__ = "0.1.0"
