-- uses: labelled_calls, training_samples
SELECT *, CASE WHEN sample_id IN (FROM training_samples) THEN 'train' ELSE 'holdout' END AS split
FROM labelled_calls
