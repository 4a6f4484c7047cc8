"""Preparation of text for language-model training: filtering, de-duplication, scoring, mixing and packing.

Each module holds one operator on DataFrames; `queries` applies them to a folder of tables.
Nothing outside this subpackage imports it.
"""
