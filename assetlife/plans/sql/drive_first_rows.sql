SELECT * FROM drive_rows ORDER BY seq LIMIT 10000
