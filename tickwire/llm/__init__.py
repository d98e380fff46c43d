"""Text corpus preprocessing for language model training.

Operators take a DataFrame with their documented columns, such as ``doc_id`` and ``text``, and
ignore all others. Nothing else in the library imports this package.
"""
