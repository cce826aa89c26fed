"""Operators that prepare text for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to the stored corpus tables.
"""
