"""Text preprocessing for language-model training: cleaning, deduplication, scoring and encoding.

Operators take DataFrames and read only the columns they reference, so other columns never cause
name collisions. Null text is treated as an empty string throughout. Nothing else in the library
depends on this package.
"""
