-- uses: layers
FROM processed_orders
