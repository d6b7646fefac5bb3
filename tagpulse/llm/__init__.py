"""Operators for preparing text, chat and embedding corpora for model training."""
