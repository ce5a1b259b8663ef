"""Build a wide feature table with one row per applicant from the applications and six history tables."""
