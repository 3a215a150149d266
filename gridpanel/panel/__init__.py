"""The hourly panel: six feeds joined into a wide table with one row per market and hour."""
