"""Preparation of text for language-model training: filters, duplicate removal, scoring, mixing and sharding."""
