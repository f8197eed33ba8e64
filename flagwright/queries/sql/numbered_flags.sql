SELECT * FROM flagged_history JOIN ${run_calendar} USING (vendor_id, process_datetime)
