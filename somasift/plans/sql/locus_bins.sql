-- uses: panel_evidence
SELECT DISTINCT chrom, pos, COLUMNS('^pon_') FROM panel_evidence
