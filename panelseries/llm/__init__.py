"""Preparation of text for language-model training: rules, deduplication,
decontamination, tokenising, packing, formatting and scoring."""
