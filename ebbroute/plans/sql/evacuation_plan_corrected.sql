-- uses: corrected_legs
SELECT * EXCLUDE (scenario, quay) FROM corrected_legs
