SELECT * EXCLUDE (file_path, modified_at), count(*) AS copies, count(DISTINCT file_path) AS file_count,
       first(file_path ORDER BY modified_at, file_path) AS first_file
FROM ${six_cell_records}
GROUP BY ALL
HAVING copies > 1
