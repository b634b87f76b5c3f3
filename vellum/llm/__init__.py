"""Preparing text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``
and any other columns): personal data, language-model scores, quality rules,
near-duplicates, fingerprints, packing, secrets, repeated lines, toxicity and
domain mixing.  :mod:`vellum.llm.queries` applies them to a folder of tables.

Common rules: a null text counts as an empty one, whole texts are read, and the
operators select the columns they need, so extra columns never clash.
"""
