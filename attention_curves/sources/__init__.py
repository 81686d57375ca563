"""Readers and writers: dump lines, curve CSV, labelled export CSV, stored stages."""
