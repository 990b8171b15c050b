"""Readers, request decoders and writers."""
