-- uses: load_fact_coffee attribute_catalog
WITH judged AS (
    SELECT value,
           CASE WHEN status = 'excluded' THEN 'excluded'
                WHEN r.iso3 IS NULL THEN 'unresolved'
                WHEN NOT EXISTS (FROM attribute_catalog a WHERE is_loaded
                                 AND a.attribute_description = o.attribute_description)
                     THEN 'other_attribute'
                WHEN o.market_year IS NULL THEN 'no_year'
                WHEN f.iso3 IS NULL THEN 'rejected'
                ELSE 'loaded' END AS verdict
    FROM coffee_observations o
    LEFT JOIN resolve_countries r ON source_name = country_name
    LEFT JOIN load_fact_coffee f ON f.iso3 = r.iso3 AND f.market_year = o.market_year)
SELECT fate, count(verdict) AS row_count, ifnull(sum(value), 0) * 60000 AS kg
FROM unnest(['excluded', 'unresolved', 'other_attribute', 'no_year', 'rejected', 'loaded']) t(fate)
LEFT JOIN judged ON verdict = fate
GROUP BY fate
