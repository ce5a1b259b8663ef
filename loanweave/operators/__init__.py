"""Generic DataFrame operators, parameterized by column name and free of lending-specific logic."""
