FROM bureau_balance
WHERE sk_id_bureau IN (SELECT sk_id_bureau FROM bureau JOIN application_test USING (sk_id_curr))
