SELECT split, sk_id_curr, target, feature, feature_value FROM {{cleaned_cells}} WHERE NOT dropped
