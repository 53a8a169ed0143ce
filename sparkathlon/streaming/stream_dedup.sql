SELECT DISTINCT * FROM vehicle_positions
