"""Operators that prepare text and embedding corpora for training language models.

Each module holds one operator with its general interface, and a thin job that applies it to the tables of a
data folder. Text jobs read ``documents`` (doc_id, text, lang, source, n_chars), vector jobs ``embeddings``
(vec_id, embedding, label).
"""
