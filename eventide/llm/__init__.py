"""Operators that turn raw crawled text into training data.

Each module holds one operator: a function from DataFrames to a DataFrame. ``jobs``
applies them to the stored tables of a folder.
"""
