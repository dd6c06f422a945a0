-- One row of attributes per vehicle.
SELECT DISTINCT vehicle_id, spec_0, spec_1, spec_2, spec_3, spec_4 FROM vehicle_specs
