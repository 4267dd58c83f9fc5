-- uses: runs = lowlands_run, run_results
SELECT * FROM run_results
