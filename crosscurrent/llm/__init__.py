"""Prepare text for training language models: extract, filter, deduplicate, score, mix and pack it.

Operators take and return DataFrames. Documents have a long ``doc_id`` and a ``text``, pages a
``page_id``, ``url`` and ``html``, and embeddings a long ``vec_id`` and an ``embedding``. A *word* is a
sequence of characters delimited by ASCII whitespace. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual output schema;
- operators that add columns keep all rows, including duplicates, and overwrite columns with the same names;
- operators that return one row per id read only the required columns and drop null ids.
  Rows are deduplicated by id, keeping the one with the smallest text or vector.

Reused intermediate results are materialised under ``spark.checkpoint.dir``, so losing an executor only
requires rerunning its own tasks. Nothing else in the library imports this package.
"""
