"""Text corpus preprocessing for language model training.

- Filtering: ``quality_rules`` and ``quality_classifier``.
- Deduplication: ``jaccard_join``, ``line_dedup`` and ``suffix_dedup``.
- Selection: ``mixing`` and ``top_k``.
- Tokenization and storage: ``bpe``, ``token_records``, ``warc`` and ``fixity``.

``queries`` applies the operators to the tables in a dataset directory, and ``documents`` defines
their shared conventions. Nothing outside this package depends on it.
"""
