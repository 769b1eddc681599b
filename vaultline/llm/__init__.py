"""Operators that prepare web text for language-model training: dedup, filtering, archives, tokens."""
