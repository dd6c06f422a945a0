-- One row per vehicle and attribute, nulls included.
SELECT DISTINCT vehicle_id, split, feature, category
FROM vehicle_specs UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS('^spec_')))
