"""Prepare a text corpus for language model training: deduplication, filtering, scoring and tokenization.

The operators take a DataFrame with the columns ``doc_id`` and ``text``. Unless documented otherwise:

- All input rows and columns are returned. Output columns overwrite input columns of the same name.
- Null text is treated as an empty string. Texts are processed in full, regardless of length.
- A document is identified by its id and text together, so null or reused ids are safe. Rows with the same id and
  text are duplicates of one document and all get the same result.
- Empty input produces an empty result.

Nothing else in the library depends on this package.
"""

from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)
