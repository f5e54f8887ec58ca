"""Text corpus preparation for language-model training: filtering, deduplication, scoring and mixing.

Documents have ``doc_id`` and ``text`` columns; web pages have ``page_id``, ``url`` and ``html``. Unless an
operator documents otherwise, null text is treated as empty, texts are processed in full, empty input produces empty
output, and extra columns are ignored. Operators named ``with_...`` preserve extra columns, overwriting any that
share a name with an output column.
"""
