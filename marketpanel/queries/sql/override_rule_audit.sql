-- uses: name_match_coverage invalid_overrides
SELECT line_no, r.source_name,
       CASE WHEN r.source_name IS NULL OR action IS NULL
                 OR action NOT IN ('map', 'exclude') THEN 'ignored'
            WHEN c.source_name IS NULL THEN 'unused'
            WHEN action = 'exclude' THEN 'excludes'
            WHEN EXISTS (FROM country_overrides o WHERE o.source_name = r.source_name
                         AND o.action = 'exclude') THEN 'overruled'
            WHEN is_hit THEN 'shadowed'
            WHEN EXISTS (FROM country_overrides o WHERE o.source_name = r.source_name
                         AND o.action = 'map' AND o.line_no > r.line_no) THEN 'superseded'
            WHEN line_no IN (SELECT line_no FROM invalid_overrides) THEN 'invalid'
            ELSE 'maps' END AS effect
FROM country_overrides r LEFT JOIN name_match_coverage c ON c.source_name = r.source_name
