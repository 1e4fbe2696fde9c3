"""Text corpus preprocessing for language-model training. Nothing else in the library imports this.

Document operators take any DataFrame with ``doc_id`` and ``text``, and page operators one with
``page_id``, ``url`` and ``html``. Whitening takes ``vec_id`` and ``embedding``, and the archive
operators take ``path`` and ``content``. Unless an operator documents otherwise:

- Null text is treated as empty, and null ids are passed through like any other id.
- Texts are never truncated. Invalid UTF-8 bytes are treated as U+FFFD.
- Each input row produces one output row, so duplicate rows produce duplicate results.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Reports ignore them and filters pass them through unchanged.
"""
