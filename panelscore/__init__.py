"""Spark jobs that clean, enrich, score, explain, rank and compare entity-by-period panels."""

__version__ = "0.1.0"
