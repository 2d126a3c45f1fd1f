"""Prepare text for language models: extraction, filtering, deduplication, encoding and packing.

Each operator takes DataFrames and returns one; ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this subpackage.

Document operators read one integer id column and one text column. Other columns may have any
name: reports ignore them, and filters pass them through unchanged.
"""
