"""Operators that clean, deduplicate, mix and encode text corpora for language-model training."""
