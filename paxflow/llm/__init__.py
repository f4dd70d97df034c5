"""Operators that prepare text for training language models.

Each module holds one operator: a function of DataFrames that keeps its own general
interface. ``queries`` applies them to a folder of tables.
"""
