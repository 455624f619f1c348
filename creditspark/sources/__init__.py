"""Readers and writers for loan panels, loan tapes and model outputs."""
