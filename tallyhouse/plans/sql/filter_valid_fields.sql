SELECT * EXCLUDE fields_valid FROM clean_orders WHERE fields_valid
