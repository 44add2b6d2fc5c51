"""Operators that prepare text corpora for training: extraction, cleaning, scoring, dedup and packing."""
