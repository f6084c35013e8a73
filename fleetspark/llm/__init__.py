"""Operators that prepare text, web pages and embeddings for training language models.

* ``quality`` and ``kneser_ney``: perplexity scoring against a reference corpus, with per-language thresholds.
* ``suffix_trees`` and ``suffix_arrays``: exact substring deduplication of long passages seen in earlier documents.
* ``jaccard`` and ``lattice``: near-duplicate clustering of texts and embeddings.
* ``bit_codes`` and ``coarse_cells``: nearest-neighbour search by inner product.
* ``spelling``: grouping of rare misspellings under their common spellings.
* ``alignment`` and ``token_pairs``: token alignment between two tokenizers.
* ``url_filter``: rule-based and model-based URL filtering.
* ``secret_scan`` and ``guesses``: credential detection and redaction.
* ``mixing``: upsampling and downsampling of sources to meet target weights.
* ``tokens``, ``packing`` and ``packing_plan``: packing of tokens into fixed-length sequences with little padding.
* ``warc`` and ``seekable``: web archives with random access.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
