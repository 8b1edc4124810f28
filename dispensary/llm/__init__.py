"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames: byte-level BPE, source mixing,
language identification, nearest neighbours, substring and near-duplicate
removal, exact top-k search, URL filtering, token counts, chat formatting,
repair of conversations, tokenizer alignment and WARC archives.
``queries`` applies them to a folder of tables.
"""
