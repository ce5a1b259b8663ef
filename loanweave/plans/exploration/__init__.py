"""Exploratory profiling of the raw tables: sizes, missing values, distributions and default rates."""
