"""Prepare a text corpus for training language models: extract, filter, deduplicate, mix and tokenize.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they all handle edge cases the same way:

* Null text is treated as an empty string, and long texts are never truncated.
* Reports have one row per input row, including rows with a null or duplicate ``doc_id``.
* Filters return the input columns unchanged, regardless of their names.
* Empty input produces an empty result with the usual schema.

Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor only
reruns its tasks. Nothing else in the library depends on this package.
"""
