"""Operators for preparing language-model training text at scale.

Each module holds one operator over a ``documents`` table (doc_id, text, ...)
and a thin query function taking ``(spark, folder)``.
"""
