SELECT * EXCLUDE (parsed), CASE WHEN strftime(parsed, '%B %d, %Y') = week_label THEN parsed::DATE END AS run_date
FROM (SELECT *, try_strptime(week_label, '%B %d, %Y') AS parsed FROM weekly_count_log)
