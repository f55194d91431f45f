"""Text corpus preparation for language model training: filter, deduplicate, mix, tokenize and archive.

Nothing else in the library depends on this package. All operators treat null text as an empty string,
split words on ASCII whitespace, and overwrite any input column that has the same name as an output
column.
"""
