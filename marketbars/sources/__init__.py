"""Readers, decoders and writers: tables, broker topics, captured frames and keyed result tables."""
