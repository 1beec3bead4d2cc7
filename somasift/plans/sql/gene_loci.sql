SELECT gene, variant_class, chrom, unnest(generate_series(start_pos, end_pos)) AS pos
FROM gene_features
