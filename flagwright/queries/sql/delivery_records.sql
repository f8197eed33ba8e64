-- Every record of every delivery; record 1 is the header.
WITH files AS (
    SELECT file_path, modified_at,
           regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM csv_files
    WHERE regexp_full_match(file_path, 'inbox/[^/]*\.csv')
), cut AS (
    SELECT file_path, modified_at, record_no,
           [if(c[1] = '"', replace(c[2:-2], '""', '"'), c)
            FOR c IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS cells
    FROM (
        SELECT file_path, modified_at, unnest(records) AS record, unnest(range(1, len(records) + 1)) AS record_no
        FROM files
    )
)
SELECT *
FROM cut
JOIN (SELECT file_path, [lower(trim(c, ' ')) FOR c IN cells] AS names FROM cut WHERE record_no = 1) USING (file_path)
