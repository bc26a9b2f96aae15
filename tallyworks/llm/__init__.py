"""Text corpus preprocessing for language model training.

* Filtering: ``quality``, ``decontamination``, ``secret_scan``, ``katz``.
* Near-duplicate removal: ``minhash`` for text, ``embedding_dedup`` for embeddings.
* Web ingestion: ``html_extraction``, ``warc``, ``capture_index``.
* Tokenisation: ``token_counts``, ``packing``.

``queries`` applies each module to the tables in a data directory. Nothing else in the library depends on this package.
"""
