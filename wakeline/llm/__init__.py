"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. All of
them treat null text as empty, process each text in full, return no rows for empty input and
tolerate extra columns of any name. Each documents how it handles ties, duplicate rows and null
ids. Nothing else in Wakeline depends on this package.
"""
