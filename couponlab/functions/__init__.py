"""Column-level building blocks: parsers, labels, vocabularies and indicators."""
