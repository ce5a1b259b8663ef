"""Update features and scores incrementally as new files and data deliveries arrive."""
