"""Distributed recommendation analytics on Spark DataFrames.

The package turns raw shop and video tables into features, neighbour lists,
association rules, collaborative-filtering recommendations, clusters and
evaluation reports. Every operator is a function from DataFrames to a
DataFrame; only the functions in :mod:`sparkrecs.sources` touch storage, and
the jobs in :mod:`sparkrecs.plans` and :mod:`sparkrecs.streaming` wire the
operators to input and output paths.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
