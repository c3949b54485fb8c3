"""Training data preparation for language models: filtering, deduplication, mixing and encoding.

Document operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, null
text is treated as empty, null ids sort last, and other columns pass through unchanged, except that
an output column replaces an input column of the same name.
"""
