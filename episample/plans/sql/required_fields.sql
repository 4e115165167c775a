-- Accepted when date, country and division are non-blank; else the first failing one.
SELECT line_no,
       NOT (date IS NULL OR trim(date) = '' OR country IS NULL OR trim(country) = '' OR division IS NULL OR trim(division) = '') AS accepted,
       CASE WHEN date IS NULL OR trim(date) = '' THEN 'date'
            WHEN country IS NULL OR trim(country) = '' THEN 'country'
            WHEN division IS NULL OR trim(division) = '' THEN 'division' END AS failed_column
FROM genome_meta
