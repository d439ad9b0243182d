"""Text corpus preprocessing for language model training.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Both are nullable, and ids need not be unique.

``warc``, ``warc_files``  content-addressed archive of web captures, and WARC import and export
``licenses``              detection of license texts and notices, with their spans
``decontamination``       benchmark contamination detection
``language``              document- and span-level language identification
``simhash``               SimHash fingerprints and near-duplicate search
``jaccard``               exact Jaccard similarity join on word shingles
``repeats``               exact substring deduplication at the byte level
``language_model``        scoring with an interpolated n-gram model
``mixing``                weighted interleaving of sources
``sharding``              uniform shuffle into equal-sized shards
``queries``               entry points that apply each of these to a directory of tables
"""
