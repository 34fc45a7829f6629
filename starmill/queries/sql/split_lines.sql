-- The non-empty lines of routed files as lists of values; place 1 is the header.
-- uses: batch_manifest
SELECT path, row_number() OVER (PARTITION BY path ORDER BY line_no) AS place,
       [if(regexp_full_match(cell, '".*"', 's'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(
            text || delimiter, replace('("(?:[^"]|"")*"|[^D]*)[D]', 'D', delimiter), 1)] AS cells
FROM (
    SELECT path, line_no, delimiter,
           regexp_replace(if(line_no = min(line_no) OVER (PARTITION BY path),
                             regexp_replace(line, '^\x{FEFF}', ''), line), '\r$', '') AS text
    FROM landing_lines JOIN batch_manifest USING (path) WHERE status = 'routed'
)
WHERE text <> ''
