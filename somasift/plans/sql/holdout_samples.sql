-- uses: training_samples
SELECT sample_id FROM clean_calls EXCEPT SELECT sample_id FROM training_samples
