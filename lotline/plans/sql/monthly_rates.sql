-- monthly_rates: reference statement over the landed tables, one view per table name.
WITH weekly AS (
  SELECT (CASE WHEN regexp_matches(regexp_replace(observation_date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(observation_date, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS observation_date, (CASE WHEN regexp_matches(regexp_replace(MORTGAGE30US, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(MORTGAGE30US, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS rate FROM rate_weeks
), monthly AS (
  SELECT strftime(observation_date, '%Y-%m') AS year_month, (round_even((avg(rate)) * 1e3, 0) / 1e3) AS rate_30yr_fixed,
         CAST(count(*) AS BIGINT) AS observations, min(observation_date) AS first_date, max(observation_date) AS last_date
  FROM weekly WHERE observation_date IS NOT NULL AND rate IS NOT NULL GROUP BY 1
)
SELECT year_month, rate_30yr_fixed, observations, first_date, last_date FROM monthly
