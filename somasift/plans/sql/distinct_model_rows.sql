-- uses: model_features
SELECT row_number() OVER () AS row_id, * FROM (SELECT DISTINCT * FROM model_features)
