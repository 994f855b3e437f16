"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents, pages or
conversations, with the job that applies it to a folder of tables:

* ``near_dedup``    - near duplicates by MinHash and connected components
* ``exact_dedup``   - equal texts by content-defined chunk recipes
* ``licenses``      - license statements by an exact set-similarity join
* ``chat``          - conversations as training text with a loss mask
* ``fingerprints``  - additive document fingerprints with a likeness
* ``quality``       - a quality score from a sparse ensemble of rules
* ``mixing``        - a mix of sources to target weights
* ``warc``          - web archives with a two-level capture index
* ``pieces``        - SentencePiece encoding and decoding
* ``line_templates``- boilerplate lines found as recurring templates
* ``spelling``      - spelling variants by neighbourhoods over a reduced alphabet
* ``periodic_runs`` - passages that repeat over and over, found in a grammar of the text
* ``packing``       - documents packed into training sequences

Nothing else in the library imports this subpackage.
"""
