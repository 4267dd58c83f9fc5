"""Evacuation plans that assign people from places to destinations."""
