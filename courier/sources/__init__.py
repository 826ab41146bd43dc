"""Readers for message files, manifests and the mail store journal, plus table sinks."""
