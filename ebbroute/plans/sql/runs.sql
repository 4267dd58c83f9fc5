-- The runs that the classic relations describe: by default a single worldwide one.
SELECT 0 AS run_id, 12 AS sea_level, -90 AS lat_min, 90 AS lat_max, -180 AS lon_min, 180 AS lon_max
