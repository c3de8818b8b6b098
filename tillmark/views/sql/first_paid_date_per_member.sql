SELECT * FROM ${first_paid_dates}
