"""Flood evacuation planning on Spark, from raw map extracts and elevation samples."""

__version__ = "0.1.0"
