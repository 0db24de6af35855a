"""Spark jobs that route service logs, score streams of URL reviews and count words."""

__version__ = "0.1.0"
