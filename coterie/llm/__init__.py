"""Operators that prepare a text corpus for language-model training.

They operate on ``documents(doc_id, text, ...)`` and share these conventions:

* A word is a run of characters other than ASCII whitespace. A null text has no words.
* Input columns pass through. An output column replaces an input column of the same name.
* Rows are matched on the composite key ``(doc_id, text)``, so null and duplicate ids are safe.
* Results do not depend on row order, partitioning or task retries.
* Intermediate tables are written to the shared directory ``spark.checkpoint.dir``.
"""
