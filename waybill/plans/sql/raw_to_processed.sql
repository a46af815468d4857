-- uses: layers
FROM row_counts
