"""Operators that prepare a text corpus for language-model training; see README.md in this directory.

Operators take DataFrames and the names of the columns to use. They ignore all other columns, and an
output column replaces an input column of the same name. Null text is treated as empty, and words
are delimited by ASCII whitespace (space and the characters 0x09 to 0x0D).
"""
