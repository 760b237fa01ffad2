"""Text preprocessing operators for language model training.

They take DataFrames with a 64-bit ``doc_id`` and a string ``text``. Nothing else in the library
depends on this package.
"""
