"""Expressions that handle nulls, infinities and division by zero consistently across the library."""
