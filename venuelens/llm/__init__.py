"""Operators that prepare a text corpus for training language models: filtering,
deduplication, decontamination, extraction, archiving, sharding and packing."""
