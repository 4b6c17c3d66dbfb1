"""Classify the party leaning of newspapers from their text with Spark."""

__version__ = "0.1.0"
