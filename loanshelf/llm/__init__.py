"""Text preprocessing for language model training: filtering, deduplication, tokenisation and packing.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- null text is treated as an empty string, and texts are never truncated;
- every row is a separate document, even if its ``doc_id`` is null or duplicated, and null ids sort last;
- other columns don't affect the result, regardless of their names;
- empty input produces empty output.

Nothing outside this subpackage depends on it.
"""
