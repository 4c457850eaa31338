"""Data quality checks, audits, reports and models. Each takes DataFrames and returns a DataFrame.

Arguments named ``raw_*`` or ``feeds`` hold unprocessed feed rows. ``facts``, ``customers`` and
``products`` are the fact and dimension tables of the star schema.
"""
