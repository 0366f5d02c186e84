"""Operators that turn a corpus of documents into training data for language models.

Input DataFrames must have `doc_id` and `text` columns. Null text is always treated as an empty
string. Reporting operators read only the columns they specify, and filtering operators pass all
columns through unchanged, so extra columns may have any name.

When text is tokenized into words, invalid UTF-8 bytes are treated as the replacement character.
"""
