SELECT lat, lon, elevation FROM elevation_samples WHERE lat > 50 AND lat < 54 AND lon > 3 AND lon < 8
