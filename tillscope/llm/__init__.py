"""Text corpus preprocessing for language model training.

=================== ==========================================================================
``decontamination`` benchmark overlap detection, even if reordered, by greedy string tiling
``toxicity``        weighted lexicon matching that handles obfuscated spellings
``jaccard``         near-duplicate document detection by an exact, size-aware set join
``lines``           exact and near-duplicate line detection by a deletion-neighbourhood join
``licenses``        licence notice detection by a paragraph classifier and template matching
``bpe``             byte-pair encoding (speculative, with verification) and decoding
``chat``            tool call linking, ordering, validation and canonical JSON serialisation
``embeddings``      near-duplicate vector detection using binary codes with error bounds
``pii``             PII detection using fixed patterns and a semi-Markov random field
``sharding``        shard assignment by weighted rendezvous hashing
=================== ==========================================================================

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Every operator treats null
text as an empty string. A ``doc_id`` identifies one text: duplicate rows are the same document and
get the same result. Rows with a null id cannot be referenced: they are never linked, modified or
dropped, and reports joined back by id have no findings for them. Empty input gives an empty result.
Extra columns are ignored, and operators that return the corpus itself pass them through regardless
of their names. ``queries`` provides predefined jobs that run on a directory of tables.
"""
