SELECT
    vehicle_id, feature, position,
    (coalesce(own.category, commonest) = known.category)::INT AS indicator
FROM spec_values AS own JOIN spec_categories AS known USING (feature)
