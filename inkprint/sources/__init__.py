"""Readers of the corpus tables: deliveries, lines, documents, token rows, marker lists."""
