-- Every raw value of both application tables.
WITH raw_applicants AS {{applicants}}
FROM {{applicant_cells(raw_applicants)}}
