"""Operators that prepare text corpora for training language models:
quality rules and classifiers, deduplication, decontamination, chat
formatting, packing and token files."""
