"""Queries over an extract folder, report jobs, the planning calendar and SQL statements of the results."""
