-- uses: classified_places
SELECT role, id, name, population, lat, lon, elevation FROM classified_places
