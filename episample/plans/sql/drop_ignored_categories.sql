-- Metadata rows outside every ignore category of the scheme: a row is dropped when the
-- column named by an ignore rule's filter equals its value exactly, NULL read as ''.
SELECT g.line_no, g.strain
FROM genome_meta g
WHERE NOT EXISTS (
  SELECT 1
  FROM scheme_rules r
  WHERE r.purpose = 'ignore'
    AND coalesce(CASE r.filter
          WHEN 'strain' THEN g.strain
          WHEN 'gisaid_epi_isl' THEN g.gisaid_epi_isl
          WHEN 'genbank_accession' THEN g.genbank_accession
          WHEN 'date' THEN g.date
          WHEN 'region' THEN g.region
          WHEN 'country' THEN g.country
          WHEN 'division' THEN g.division
          WHEN 'location' THEN g.location
          WHEN 'region_exposure' THEN g.region_exposure
          WHEN 'country_exposure' THEN g.country_exposure
          WHEN 'division_exposure' THEN g.division_exposure
          WHEN 'pango_lineage' THEN g.pango_lineage
          WHEN 'host' THEN g.host
          WHEN 'originating_lab' THEN g.originating_lab
          WHEN 'authors' THEN g.authors
        END, '') = coalesce(r.value, '')
)
