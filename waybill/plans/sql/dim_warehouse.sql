-- uses: layers
SELECT * EXCLUDE (source_file) FROM processed_warehouses
