"""Readers for raw market reports from tables, streams and folders of files."""
