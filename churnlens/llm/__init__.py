"""Operators for preparing language-model training text.

Every module holds one operator; ``jobs`` applies them to the stored tables.
"""
