"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames: language identification, near-duplicate
grouping, repeated-passage removal, quality rules, licence scans, source mixing, sharding, byte-level
BPE, chat formatting and nearest-neighbour search. Nothing else in the package imports this one.
"""
