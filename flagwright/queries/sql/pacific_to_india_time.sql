SELECT update_id, wall_time AS pacific_time, instant AS utc_time,
       timezone('Asia/Kolkata', timezone('UTC', instant)) AS india_time
FROM ${timed_updates}
