-- uses: clean_calls
SELECT sample_id FROM clean_calls GROUP BY sample_id
ORDER BY md5('42:' || sample_id), sample_id LIMIT 100
