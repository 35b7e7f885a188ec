"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. All handle edge cases the same way:

- Rows with a null ``doc_id`` are dropped. Rows are deduplicated by ``doc_id``, keeping the text that sorts last.
- Null text is treated as empty. A long text is processed in full by a single task.
- Other columns are never read and cannot collide with output columns. Empty input produces an empty result.

Nothing else in the library imports this subpackage.
"""
