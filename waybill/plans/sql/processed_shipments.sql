-- uses: layers
FROM processed_shipments
