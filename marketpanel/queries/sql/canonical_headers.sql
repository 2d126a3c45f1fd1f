-- uses: export_fields
SELECT snapshot_date, source, file_no, position, raw_header,
       CASE WHEN is_year THEN trim(raw_header, ' ')::INT::VARCHAR
            WHEN source <> 'codes' THEN raw_header
            WHEN style IN ('ISO2 CODE', 'ISO2CODE') THEN 'iso2'
            WHEN style IN ('ISO3 CODE', 'ISO3CODE') THEN 'iso3'
            WHEN style = 'LABEL EN' THEN 'country_name'
            WHEN style IN ('CONTINENT', 'REGION') THEN lower(style)
            ELSE raw_header END AS column_name,
       is_year
FROM (SELECT *, replace(upper(trim(raw_header, ' ')), '_', ' ') AS style,
             source = 'population' AND regexp_full_match(raw_header, ' *[0-9]{1,4} *') AS is_year
      FROM (SELECT *, unnest(fields) AS raw_header, generate_subscripts(fields, 1)::INT AS position
            FROM export_fields WHERE is_header))
