"""Data sources: files, file contents stored in a table, and relational databases."""
