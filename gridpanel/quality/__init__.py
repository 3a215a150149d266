"""Data quality checks for missing reports, invalid rows and inconsistent input."""
