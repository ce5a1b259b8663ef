SELECT split, sk_id_curr, target, feature, feature_value, feature_text FROM {{featured_cells}}
