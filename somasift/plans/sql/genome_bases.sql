SELECT chrom, 100 * tile + i AS pos, upper(seq[i]) AS base
FROM (SELECT *, unnest(generate_series(1, length(seq))) AS i FROM ref_tiles)
