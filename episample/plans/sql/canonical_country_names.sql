-- Feed place columns renamed; country alias names replaced by the official name of their code.
WITH official AS (SELECT code, min(name) AS official FROM places WHERE kind = 'country' AND name_type = 'official' GROUP BY code),
alias AS (SELECT p.name AS alias, min(o.official) AS official FROM places p JOIN official o ON p.code = o.code
          WHERE p.kind = 'country' AND p.name_type = 'alias' GROUP BY p.name)
SELECT coalesce(a1.official, f.country_region) AS country, coalesce(a2.official, f.province_state) AS province,
       f.report_date, f.confirmed
FROM case_feed_global f LEFT JOIN alias a1 ON f.country_region = a1.alias LEFT JOIN alias a2 ON f.province_state = a2.alias
