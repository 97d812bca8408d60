"""Preparation of language-model training text: cleaning, de-duplication, counting and packing.

Each module holds one operator on DataFrames; ``queries`` applies them to whole tables.
"""
