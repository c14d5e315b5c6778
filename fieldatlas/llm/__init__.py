"""Operators that prepare text for training language models.

Each module holds one operator that works on DataFrames, and the ready-made job
that applies it to a folder of tables.  ``documents`` has the columns doc_id,
text, lang, source and n_chars; ``conversations`` has conv_id, turn, role and text.
"""
