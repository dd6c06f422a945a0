SELECT * FROM latest_drive_rows
