"""Corpus preparation for language-model training.

Operators over tables of documents (``doc_id, text, lang, source``), web pages
(``page_id, url, html``) and benchmark items (``item_id, text``): licence
scans, benchmark decontamination, token counts, main-text extraction, URL
filters, near-duplicate documents, repeated lines, secret scans, weighted
mixing and quality rules.  Each takes DataFrames and returns a DataFrame.
"""
