"""Data I/O: explicit schemas, datasets and tables with upsert support."""
