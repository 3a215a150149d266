"""The six cleaned feeds built from raw reports: load, wind, price, fuel mix, offers and gas."""
