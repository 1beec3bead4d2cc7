-- uses: classed_calls
SELECT * EXCLUDE (call_class) FROM classed_calls WHERE call_class <> 'noise'
