SELECT * EXCLUDE fields_valid FROM clean_orders WHERE status IN ('paid', 'completed')
