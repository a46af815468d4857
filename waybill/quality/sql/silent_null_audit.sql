-- uses: layers, silent_nulls
FROM silent_nulls
