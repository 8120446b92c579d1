"""Operators that prepare web text for language-model training: clean, compare, filter and pack documents."""
