-- Exposure places filled from the sampling place where null, blank or 'unknown'.
SELECT line_no,
       CASE WHEN region_exposure IS NULL OR trim(region_exposure) = '' OR lower(region_exposure) = 'unknown' THEN region ELSE region_exposure END AS region_exposure,
       CASE WHEN country_exposure IS NULL OR trim(country_exposure) = '' OR lower(country_exposure) = 'unknown' THEN country ELSE country_exposure END AS country_exposure,
       CASE WHEN division_exposure IS NULL OR trim(division_exposure) = '' OR lower(division_exposure) = 'unknown' THEN division ELSE division_exposure END AS division_exposure
FROM genome_meta
