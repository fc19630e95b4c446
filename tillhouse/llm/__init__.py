"""Text corpus preparation for language-model training: scanning, filtering, deduplication, tokenisation and sharding.

Operators take a DataFrame with the columns `doc_id` and `text`. Null text is treated as empty. An
operator that adds columns overwrites input columns with the same names and leaves all others unchanged.
"""
