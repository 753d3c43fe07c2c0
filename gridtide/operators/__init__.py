"""Reusable, dataset-agnostic DataFrame transformations.

Operators that take ``keys`` treat each key as an independent series; without keys the whole table
is one series. Keys must not be null.
"""
