-- In a repeated hour DuckDB takes the later instant; going by way of the hour before gives the earlier.
WITH split AS (
    SELECT *, regexp_extract(
        trim(regexp_replace(status_time_text, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' '),
        '^(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d?):(\d\d?) ([AaPp])[Mm]$',
        ['mo', 'd', 'y', 'h', 'mi', 's', 'half']
    ) AS t
    FROM case_updates
), numbered AS (
    SELECT * REPLACE (try_cast(t AS STRUCT(mo INT, d INT, y INT, h INT, mi INT, s INT, half VARCHAR)) AS t) FROM split
), stated AS (
    SELECT * EXCLUDE (t), t.y IS NOT NULL AS has_shape,
           CASE WHEN t.y > 0 AND t.h BETWEEN 1 AND 12 AND t.mi < 60 AND t.s < 60
                THEN try(make_timestamp(t.y, t.mo, t.d, t.h % 12 + if(upper(t.half) = 'P', 12, 0), t.mi, t.s))
           END AS wall_time
    FROM numbered
)
SELECT *, least(
    timezone('UTC', timezone('America/Los_Angeles', wall_time)),
    timezone('UTC', timezone('America/Los_Angeles', wall_time - INTERVAL 1 HOUR)) + INTERVAL 1 HOUR
) AS instant
FROM stated
