SELECT * FROM clean_fuel_days WHERE COLUMNS(*) IS NOT NULL
