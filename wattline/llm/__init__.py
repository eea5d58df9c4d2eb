"""Operators that prepare text and embeddings for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function;
:mod:`wattline.llm.queries` applies them to the tables of a data folder.
"""
