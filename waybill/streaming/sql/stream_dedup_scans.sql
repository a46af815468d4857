-- uses: layers
SELECT * EXCLUDE (step) FROM timely_scans
