"""Text preprocessing operators for language model training.

Operators take a DataFrame with an integer `doc_id` and a string `text` column, and ignore all other
columns regardless of name. Null text is treated as empty, and empty input produces empty output.
Nothing else in somasift depends on this package.
"""
