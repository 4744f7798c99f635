"""Operators that prepare a text corpus for training a language model.

=====================  ==========================================================================
``languages``          language identification using bit-sliced Bloom filters of n-grams
``toxicity``           a linear classifier on n-grams scaled by naive Bayes log-count ratios
``quality``            kernel ridge scores over document statistics, with isotonic calibration
``url_filters``        allowlist and blocklist rules, with blocks propagated to URL aliases
``near_duplicates``    one-permutation MinHash, verified against the full shingle sets
``decontamination``    benchmark overlap detection and removal using only built-in functions
``vector_search``      nearest neighbour search over int8 tiles with error bounds
``byte_pairs``         byte-level BPE encoding and decoding
``token_counts``       unigram token counts by dynamic programming over a trie
``language_model``     log-probabilities under a log-bilinear model
``queries``            each operator applied to the tables in a corpus directory
=====================  ==========================================================================

Documents are passed as DataFrames with a long ``doc_id`` and a string ``text``. Operators read only
the columns they specify, so extra columns never cause name collisions, and filters pass them
through unchanged. Null text is treated as empty. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
