"""Preparation of training text at corpus scale.

One module per operation; each takes DataFrames or columns and keeps its work in
Spark. Python runs only inside tasks, on Arrow batches.

- ``bpe``: byte-pair encoding and decoding with a public vocabulary
- ``token_counts``: longest-match piece counts without building the pieces
- ``packing``: fixed-length token matrices with segment bounds
- ``mixing``: curriculum mixes of sources by weight schedules
- ``near_duplicates``: groups of texts with nearly equal shingle sets
- ``quality``: importance resampling towards good text
- ``secrets``: credentials and random strings
- ``neighbours``: approximate nearest neighbours by cosine
- ``near_vectors``: groups of near-equal vectors
- ``conversations``: the cheapest repair of damaged chat turns
- ``spelling``: spelling variants of the words of a corpus
- ``warc``: web archives compressed with a dictionary of their own
- ``fingerprints``: set sketches of passages that tell versions apart
- ``queries``: the operations applied to a folder of tables
"""
