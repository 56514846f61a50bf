"""Spark jobs that build, maintain, audit and analyse a star schema of aircraft position snapshots."""

__version__ = "0.1.0"
