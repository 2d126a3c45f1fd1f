-- uses: resolve_countries
WITH RECURSIVE
tags AS (SELECT country_name AS name, 'code ' || country_code AS tag FROM coffee_observations
         UNION SELECT source_name, 'key ' || iso3 FROM resolve_countries),
links AS (SELECT a.name, b.name AS other FROM tags a JOIN tags b USING (tag) WHERE a.name <> b.name),
reach(source_name, member) AS (
    SELECT source_name, source_name FROM resolve_countries WHERE source_name IS NOT NULL
    UNION SELECT source_name, other FROM reach JOIN links ON name = member)
SELECT reach.source_name, min(member) AS lineage, count(*) AS name_count,
       if(count(DISTINCT iso3) = 1, min(iso3), NULL) AS lineage_iso3
FROM reach JOIN resolve_countries r ON r.source_name = member
GROUP BY ALL
