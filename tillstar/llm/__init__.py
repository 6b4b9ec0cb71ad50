"""Text and vector preprocessing for LLM training: filtering, deduplication, search, encoding and storage.

Nothing else in the library imports this package. Its operators read only their documented input columns, so extra
columns have no effect. Each operator's docstring describes how it handles null, empty and duplicate rows.
"""
