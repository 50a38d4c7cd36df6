"""Preparing text corpora for language-model training: filters, scans, packing and output."""
