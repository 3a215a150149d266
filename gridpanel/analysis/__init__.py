"""Descriptive analysis: panel profiling, chart data and market reports."""
