"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to a
corpus folder:

- ``quality``: rule-based quality filter
- ``near_duplicates``: near-duplicate groups through a forest of sorted MinHash orders
- ``secrets``: credentials, judged by how many owners hold a copy
- ``mixing``: source mixing to target weights
- ``packing``: training sequences filled with lexically similar documents
- ``chat``: reply trees rendered as training conversations
- ``vector_search``: exact top-k by inner product
- ``html_text``: main text of web pages
- ``warc``: web archives written and read as chunked records
- ``personal_data``: personal data found by patterns and a trained tagger
- ``conversation_repair``: cheapest edits that put a damaged conversation in order
- ``hard_negatives``: vectors of other labels that score nearly as high as an anchor's own
- ``byte_pairs``: byte-level BPE token ids of texts, and the texts back from them
"""
