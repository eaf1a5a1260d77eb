"""Spark jobs that prepare labelled posts, train sentiment models and analyse the runs."""

__version__ = "0.1.0"
