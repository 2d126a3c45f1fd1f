-- uses: suggest_overrides suggest_overrides_by_words load_fact_coffee
WITH drafts AS (
    SELECT source_name, coalesce(spelt.iso3, titled.iso3) AS iso3
    FROM (FROM suggest_overrides WHERE rank = 1) spelt
    FULL JOIN (FROM suggest_overrides_by_words WHERE rank = 1) titled USING (source_name)),
extended AS (
    SELECT * REPLACE (line_no::HUGEINT AS line_no) FROM country_overrides
    UNION ALL BY NAME SELECT *, 'map' AS action, 1e19::HUGEINT AS line_no FROM drafts),
names_after AS (WITH country_overrides AS (FROM extended) FROM ({{resolve_countries}})),
facts_then AS (WITH country_overrides AS (FROM extended) FROM ({{load_fact_coffee}})),
years AS (
    SELECT DISTINCT source_name, iso3, market_year
    FROM coffee_observations JOIN names_after ON source_name = country_name
    WHERE market_year IS NOT NULL AND attribute_description IN (
        'Production', 'Imports', 'Exports', 'Domestic Consumption', 'Beginning Stocks', 'Ending Stocks'))
SELECT d.source_name, d.iso3, status AS status_after,
       (SELECT count(*) FROM years WHERE source_name = d.source_name) AS year_count,
       (SELECT count(DISTINCT market_year) FROM years own JOIN years other USING (market_year)
        WHERE own.source_name = d.source_name AND other.iso3 = d.iso3
          AND other.source_name <> d.source_name) AS overlap_years,
       ifnull(was.n, 0) AS facts_before, ifnull(becomes.n, 0) AS facts_after,
       (ifnull(becomes.kg, 0) - ifnull(was.kg, 0))::DECIMAL(38, 4) AS consumption_change_kg
FROM drafts d JOIN names_after USING (source_name)
LEFT JOIN (SELECT iso3, count(*) AS n, sum(domestic_consumption_kg) AS kg
           FROM load_fact_coffee GROUP BY iso3) was ON was.iso3 = d.iso3
LEFT JOIN (SELECT iso3, count(*) AS n, sum(domestic_consumption_kg) AS kg
           FROM facts_then GROUP BY iso3) becomes ON becomes.iso3 = d.iso3
