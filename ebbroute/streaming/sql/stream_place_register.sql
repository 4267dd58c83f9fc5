-- uses: edited_nodes
SELECT id, version, name, place_class, population, lat, lon, harbour, timestamp AS edited_at
FROM edited_nodes
QUALIFY version = max(version) OVER (PARTITION BY id) AND located AND is_place AND NOT deleted
