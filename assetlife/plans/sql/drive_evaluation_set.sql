SELECT split, id, serial_number, date, model, capacity_bytes, COLUMNS('^smart_'), label
FROM held_out_drives JOIN drive_ids USING (serial_number) JOIN drive_labels USING (id)
