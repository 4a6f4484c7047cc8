"""Reusable ``DataFrame -> DataFrame`` operators of the catalog health reports."""
