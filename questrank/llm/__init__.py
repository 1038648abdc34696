"""Building blocks for preparing language-model training data on Spark.

Each module holds one operator that takes and returns DataFrames: source
mixing, toxicity scoring, token files, near and exact duplicates, benchmark
decontamination, chat formatting, surrogates for personal data, page text
extraction, URL rules, byte-level BPE, whitening of embeddings and periodic
word runs.
"""
