"""Operators that prepare billing notes, tickets and other text for language-model training."""
