"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any further columns) and, below it, the report that applies the operator to
a dataset folder:

* ``quality``         - n-gram counts per language, documents judged by perplexity
* ``exact_dedup``     - identical texts, with a Bloom filter in front of the shuffle
* ``simhash``         - near copies by 64-bit fingerprints
* ``decontamination`` - passages of evaluation sets found in and removed from documents
* ``bpe``             - byte-level BPE encoding and decoding by a transducer
* ``token_files``     - token ids stored with compressed document boundaries
* ``sharding``        - shards of equal size by sampled splitters
* ``urls``            - rules and a classifier for page addresses
* ``licences``        - known licence texts by canonical digest
* ``secrets``         - credentials in text, false alarms removed by a random forest
* ``personal``        - personal data in text, found by patterns and boosted trees
* ``phrases``         - words that occur together more often than their parts suggest
* ``conversations``   - conversations repaired with the cheapest edits

Null texts count as empty.  Other columns pass through untouched, whatever
their names.
"""
