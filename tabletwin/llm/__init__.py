"""Operators that turn a raw text corpus into training data for language models.

Documents have an integer ``doc_id`` and a ``text``, pages a ``page_id``, ``url`` and ``html``, and embeddings a
``vec_id``, ``embedding`` and ``label``. Additional columns may have any name: an operator either ignores them or
passes them through unchanged. Nothing else in the library depends on this package.
"""
