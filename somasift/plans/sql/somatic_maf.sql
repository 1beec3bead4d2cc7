-- uses: somatic_sites
SELECT chrom AS Chromosome, pos AS Start_position, ref AS Reference_Allele,
  alt AS Tumor_Seq_Allele2, gene AS Hugo_Symbol, variant_class AS Variant_Classification,
  variant_type AS Variant_Type, ref_context, gc_content
FROM somatic_sites
