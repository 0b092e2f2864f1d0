"""Readers and normalisers of every landed input: tables, feeds, pages, history, drops, topics."""
