SELECT * FROM ${lines_in_windows} LEFT JOIN ${first_paid_dates_per_spelling} USING (member_number, sub_event_name)
