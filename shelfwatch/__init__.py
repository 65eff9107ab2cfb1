"""Spark jobs that turn landed app-store responses into a typed, audited and analysable catalogue."""

__version__ = "0.1.0"
