-- Both application tables, marked by split.
SELECT 'train' AS split, * FROM application_train
UNION ALL BY NAME
SELECT 'test' AS split, * FROM application_test
