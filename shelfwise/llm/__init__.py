"""Preparing text for language-model training: cleaning, de-duplication,
tokenising, formatting and packing of document collections."""
