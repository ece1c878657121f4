"""Operators: queries over the star and the raw tables, each a DataFrame-to-DataFrame function."""
