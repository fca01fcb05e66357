"""Operators that prepare text corpora for training language models; ``jobs`` runs each over stored tables."""
