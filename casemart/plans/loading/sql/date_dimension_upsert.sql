SELECT date_id, full_date, day, month, year, quarter, is_new FROM grown_dates
