SELECT 0 AS run_id, 12 AS sea_level, 50 AS lat_min, 54 AS lat_max, 3 AS lon_min, 8 AS lon_max
