-- uses: layers
FROM facts
