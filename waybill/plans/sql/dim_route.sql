-- uses: layers
FROM route_dimension
