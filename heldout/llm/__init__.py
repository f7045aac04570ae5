"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and, below it, the job
``job(spark, data_dir)`` that applies it to a whole table:

* ``language``      language of a text from the ranks of its character n-grams
* ``exact_copies``  equal texts, found in Patricia tries
* ``near_copies``   near-equal texts, from SimHash fingerprints a few bits apart
* ``line_copies``   lines that repeat an earlier line up to one word
* ``repeats``       byte passages that an earlier document already holds
* ``mixing``        sources drawn to target weights and dealt to output shards
* ``packing``       token sequences of a fixed length, packed by best fit
* ``token_files``   token ids in binary files with compressed document boundaries
* ``neighbours``    approximate nearest neighbours in graphs over vector shards
* ``whitening``     embeddings rotated and scaled to unit variance
* ``prefix_trie``   the trie of conversations that begin alike
* ``retrieval_packing``  full token sequences of lexically related documents
* ``quality``       a linear quality score over hashed word n-grams

``encoding`` and ``components`` are helpers that several of them use.
"""
