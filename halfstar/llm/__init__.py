"""Preparation of language-model training text on Spark.

Filters, classifiers, de-duplication, mixing and packing over a table of
documents (doc_id, text, lang, source, n_chars), plus nearest-neighbour search
over embeddings.  Nothing else in the library imports this subpackage.
"""
