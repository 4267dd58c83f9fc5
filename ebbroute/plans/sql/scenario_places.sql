-- The places that the corrected relations route: by default the register at one sea level.
-- uses: place_register
SELECT 0 AS scenario, 12 AS sea_level, * FROM place_register
