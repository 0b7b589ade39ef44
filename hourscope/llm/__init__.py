"""Text operators for preparing language-model training data.

Each module holds one operator over DataFrames; ``queries.py`` applies them to
whole tables with production settings.  Nothing outside this package imports it.
"""
