"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

Operators read documents from the columns `doc_id` (an integer) and `text`. Operators that return input rows
pass extra columns through, and an added column replaces any existing column with the same name.
Nothing else in the library depends on this subpackage.
"""
