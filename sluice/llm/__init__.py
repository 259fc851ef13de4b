"""Operators that prepare text, vector and conversation tables for model training."""
