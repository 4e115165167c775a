-- Genomes submitted by the end of 2021 per country code and week, with those expected in the end.
WITH names AS (SELECT name, min(code) AS code FROM places WHERE kind = 'country' GROUP BY name),
m AS (SELECT trim(CASE WHEN country_exposure IS NULL OR trim(country_exposure) = '' OR lower(country_exposure) = 'unknown' THEN country ELSE country_exposure END) AS place,
             CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day,
             CASE WHEN regexp_full_match(date_submitted, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date_submitted, '%Y-%m-%d') AS DATE) END AS sent
      FROM genome_meta),
w AS (SELECT code, day - CAST(dayofweek(day) AS INTEGER) + 3 AS wed, sent - CAST(dayofweek(sent) AS INTEGER) + 3 AS sent_wed
      FROM m JOIN names ON place = name WHERE day IS NOT NULL AND sent IS NOT NULL AND code <> ''),
-- 2021-12-25 is the Saturday that closes the last whole week of the year; 2021-12-22 is its Wednesday.
r AS (SELECT code, year(wed) || '_EW' || lpad(CAST((dayofyear(wed) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS period,
             (DATE '2021-12-22' - wed) // 7 AS age, greatest(0, (sent_wed - wed) // 7) AS delay
      FROM w WHERE wed <= DATE '2021-12-22'),
h AS (SELECT age, delay, count(*) AS n FROM r GROUP BY ALL),
f AS (SELECT d, coalesce(sum(n) FILTER (delay <= d) / nullif(sum(n) FILTER (delay <= d - 1), 0), 1) AS f
      FROM range(1, (SELECT max(age) + 1 FROM h)) AS t(d) JOIN h ON age >= d GROUP BY d)
SELECT code, period, count(*) FILTER (delay <= age) AS submitted,
       count(*) FILTER (delay <= age) * coalesce((SELECT product(f) FROM f WHERE d > r.age), 1) AS expected,
       count(*) FILTER (delay > age) AS late
FROM r GROUP BY code, period, age
