"""Text-corpus operators for preparing training data.

Each module holds one operator over a table of documents: fingerprints, toxicity
scores, repeated-passage removal, secret and licence scans, near-duplicate
classes, language identification, language-model scores, token encoding and
benchmark decontamination.  Others work on vectors (exact search, hard negatives)
and on conversations (the trie of shared beginnings).  ``jobs`` applies them to the
tables of a data folder.
"""
