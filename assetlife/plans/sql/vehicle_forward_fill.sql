SELECT * FROM filled_vehicle_rows
