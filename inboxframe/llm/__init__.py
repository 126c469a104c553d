"""Text corpus preparation for language-model training. The rest of the library does not need it.

Operators take and return DataFrames, and ``queries`` applies them to the tables in a data folder.
"""
