"""Jobs that build grids, stores, audits and flood maps from elevation samples."""
