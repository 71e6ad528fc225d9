"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames: duplicate removal (``exact``,
``simhash``, ``passages``), labelling (``language``, ``licenses``, ``chat``),
sampling and placement (``mixing``, ``sharding``), sequence packing
(``packing``) and nearest vectors (``topk``). ``queries`` applies them with
production settings to a folder of tables. Nothing outside this package
imports it.
"""
