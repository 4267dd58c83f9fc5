-- uses: runs = requested_runs, classified_places, classic_legs, classic_arrivals
SELECT run_id, status,
    (SELECT sum(population) FROM classified_places p WHERE p.run_id = r.run_id AND role = 'unsafe')
        ::BIGINT AS total_evacuees,
    if(status = 'done', (SELECT count(*) FROM classic_legs l WHERE l.run_id = r.run_id), NULL)
        AS plan_rows,
    if(status = 'done', (SELECT count(*) FROM classic_arrivals a WHERE a.run_id = r.run_id), NULL)
        AS destination_rows
FROM checked_requests r
