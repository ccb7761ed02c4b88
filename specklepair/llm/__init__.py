"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame-in, DataFrame-out functions plus the
job that applies it to the tables of a data folder:

* ``secrets``          -- credentials and random-looking strings in documents
* ``sharding``         -- balanced shards by a k-d tree over document metadata
* ``decontamination``  -- benchmark passages inside documents
* ``near_duplicates``  -- groups of documents with close SimHash fingerprints
* ``licenses``         -- license and copyright notices
* ``chat``             -- reversible chat formatting with a loss mask
* ``extraction``       -- main text of web pages by per-host wrappers
* ``mixing``           -- weighted mixing of sources to token budgets
* ``fingerprints``     -- closed-syncmer fingerprints of documents
* ``quality``          -- importance resampling toward known good documents
* ``merkle``           -- one digest that vouches for every document, with proofs
* ``hard_negatives``   -- vectors of another label that score nearly as high as a positive
* ``resemblance``      -- groups of documents that share most of their word shingles

``common`` holds what they share.
"""
