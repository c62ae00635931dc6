"""Operators that prepare text corpora for training language models.

Most modules hold one operator on a table of documents (``doc_id``, ``text``
and any further columns) and a job of ``(spark, data_dir)`` that applies it to
the stored tables:

* ``near_copies``: near-duplicate documents by fingerprint distance
* ``exact_copies``: documents equal but for white space
* ``secrets``: credentials left in texts
* ``reshard``: even shards with the fewest bytes moved
* ``contamination``: benchmark passages in documents
* ``packing``: fixed-length training sequences
* ``token_counts``: tokens of each text
* ``url_rules``: allow and block rules on page addresses
* ``language``: language identification
* ``repeats``: long byte strings that occur earlier in the corpus
* ``archive``: web pages as WARC records, each payload stored once
* ``prefix_tree``: what conversations share at their beginning
* ``hard_negatives``: vectors of another label that score nearly as high as a positive
"""
