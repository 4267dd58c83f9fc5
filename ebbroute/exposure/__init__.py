"""Flood exposure analysis for areas, districts, roads, buildings and facilities."""
