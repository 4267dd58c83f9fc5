"""Derive places, outlines and regional extracts from raw map extracts."""
