"""Operators for preparing language-model training data: quality and safety
filters, de-duplication, decontamination, packing and archive handling."""
