"""Readers for the operations tables, the document-store export and the request log."""
