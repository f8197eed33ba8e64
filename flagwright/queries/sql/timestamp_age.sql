WITH timed AS (
    FROM ${timed_updates} WHERE instant IS NOT NULL
), moments AS (
    SELECT DISTINCT wall_time, instant, TIMESTAMP '2025-02-28 23:30:00' AS now, instant <= now AS is_past,
           greatest(if(is_past, 1, -1) * date_diff('month', wall_time, TIMESTAMP '2025-03-01 05:00:00'), 0) AS most
    FROM timed
), tried AS (
    SELECT *, wall_time + to_months(m::INT) AS moved,
           if(is_past,
              least(timezone('UTC', timezone('America/Los_Angeles', moved)),
                    timezone('UTC', timezone('America/Los_Angeles', moved - INTERVAL 1 HOUR)) + INTERVAL 1 HOUR),
              TIMESTAMP '2025-03-01 05:00:00' + to_months(m::INT) - INTERVAL 330 MINUTE) AS mark,
           date_diff('second', mark, greatest(instant, now)) AS rest
    FROM (SELECT *, unnest(generate_series(greatest(most - 5, 0), most)) AS m FROM moments)
), aged AS (
    SELECT wall_time, is_past, max(m) AS m, min(rest) AS rest FROM tried WHERE rest >= 0 GROUP BY ALL
)
SELECT update_id, (m // 12)::INT AS years, (m % 12)::INT AS months, (rest // 86400)::INT AS days,
       (rest % 86400 // 3600)::INT AS hours, (rest % 3600 // 60)::INT AS minutes,
       if(is_past, 'ago', 'from now') AS direction,
       format('{} years, {} months, {} days, {} hours, {} minutes {}', years, months, days, hours, minutes, direction)
           AS age_text
FROM timed JOIN aged USING (wall_time)
