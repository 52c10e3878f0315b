"""Operators for preparing language-model training data.

Every module holds one operator with a general interface; ``queries`` applies
them to the tables of a data folder.
"""
