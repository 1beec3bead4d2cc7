-- uses: variant_frequencies
-- Reads `grouped_calls`: labelled calls whose refs and means are settled within `grp`.
SELECT c.* EXCLUDE (site_ref),
  coalesce(dbsnp_af, avg(dbsnp_af) OVER g, 0) AS dbsnp_af, coalesce(dbsnp, 0) AS dbsnp,
  coalesce(esp_af, avg(esp_af) OVER g, 0) AS esp_af, coalesce(esp, 0) AS esp,
  coalesce(thousand_af, avg(thousand_af) OVER g, 0) AS thousand_af,
  coalesce(thousand, 0) AS thousand,
  coalesce(gnomad_af, avg(gnomad_af) OVER g, 0) AS gnomad_af, coalesce(gnomad, 0) AS gnomad
FROM (SELECT *, min(ref) OVER (PARTITION BY grp, chrom, pos, alt) AS site_ref FROM grouped_calls) c
LEFT JOIN variant_frequencies f
  ON f.chrom = c.chrom AND f.pos = c.pos AND f.ref = c.site_ref AND f.alt = c.alt
WINDOW g AS (PARTITION BY grp)
