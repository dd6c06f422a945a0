SELECT * EXCLUDE (fleet, split) FROM model_scores WHERE fleet = 'vehicle'
