SELECT DISTINCT * EXCLUDE (at_stand) FROM ${adds_under_calendar} WHERE at_stand
