-- Each run request with its status and its arguments as numbers.
WITH typed AS (
    SELECT run_id, dataset, output_name,
        if(regexp_full_match(sea_level, '[+-]?[0-9]+'), try_cast(sea_level AS INTEGER), NULL) AS level,
        [try_cast(bound AS DOUBLE) FOR bound IN [lat_min, lat_max, lon_min, lon_max]
            IF regexp_full_match(bound, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(bound AS DOUBLE))] AS box
    FROM flood_runs
)
SELECT run_id, level AS sea_level,
    box[1] AS lat_min, box[2] AS lat_max, box[3] AS lon_min, box[4] AS lon_max,
    CASE WHEN level IS NULL THEN 'bad_sea_level'
        WHEN dataset IS DISTINCT FROM 'map_elements' THEN 'bad_dataset'
        WHEN len(box) < 4 THEN 'bad_box'
        WHEN regexp_full_match(output_name, '[A-Za-z0-9_-]{1,100}') THEN 'done'
        ELSE 'bad_output' END AS status
FROM typed
