"""Corpus preparation for language-model training: filters, duplicate removal,
classifiers, source mixing and tokenization over document tables.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of tables. Nothing outside this package imports it.
"""
