SELECT * EXCLUDE (fleet, mean_cost) FROM model_scores WHERE fleet = 'drive'
