"""Operators for preparing language-model training data: filters, fingerprints, scans, packing and token files."""
