"""Operators for preparing text corpora: cleaning, de-duplication, mixing, tokenising.

Each module holds one operator with a general interface over any DataFrame;
``jobs`` applies them to the tables of a data folder. Nothing outside this
subpackage imports it.
"""
