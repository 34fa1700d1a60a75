"""Operations on text corpora for preparing training data.

Each module holds one operation as functions from DataFrames to a DataFrame:
packing, near-duplicate joins, toxicity, fingerprints, embedding duplicates,
language identification, URL filters, source mixing, license scans and
language-model scoring.  ``queries`` applies them to a folder of stored tables.
"""
