-- uses: resolve_countries
SELECT count(*) AS name_count,
       count(*) FILTER (status = 'exact') AS exact_count,
       count(*) FILTER (status = 'override') AS override_count,
       count(*) FILTER (status = 'excluded') AS excluded_count,
       count(*) FILTER (status IN ('unresolved', 'invalid_override')) AS unresolved_count,
       unresolved_count = 0 AS gate_passed
FROM resolve_countries
