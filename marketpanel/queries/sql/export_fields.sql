-- The unquoted fields of each non-empty line from the header on; null if it is badly quoted.
WITH lines AS (
    SELECT *, if(source = 'codes', ';', ',') AS mark,
           line_no = if(source = 'population', 5, 1) AS is_header,
           if(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) AS text,
           '("(?:[^"]|"")*"|[^"' || mark || ']*)' || mark AS field
    FROM export_lines
    WHERE source IN ('observations', 'codes', 'population', 'overrides')
      AND line_no >= if(source = 'population', 5, 1))
SELECT snapshot_date, source, file_no, line_no, line_text, is_header,
       CASE WHEN regexp_full_match(text || mark, '(' || field || ')*') THEN [
           if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
           FOR f IN regexp_extract_all(text || mark, field, 1)] END AS fields
FROM lines WHERE text <> ''
