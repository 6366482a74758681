"""Operators that turn a corpus of documents and embeddings into training data.

Unless its docstring says otherwise, every operator follows these rules. Documents have an integer
``doc_id`` and a ``text``; embeddings have an integer ``vec_id`` and an ``embedding``. Null text is
treated as empty, and empty input produces empty output. Other columns may have any name. When an
operator passes them through, an output column overwrites an input column of the same name.
"""
