"""Rollcall finds and counts named entity mentions in forum feeds using Apache Spark."""

__version__ = "0.1.0"
