SELECT seq, vehicle_id, time_step, rul, label FROM labelled_vehicle_rows
