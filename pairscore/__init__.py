"""Sentence-pair similarity jobs on Spark.

The package reads tables of sentence pairs, cleans and validates them,
computes lexical and embedding features, tokenizes text against a
vocabulary, trains a linear similarity regressor with data-parallel AdamW,
scores pairs, measures agreement with labels (mean absolute error, Pearson
correlation, per-batch metrics), combines and compares model scores, and
writes submission sheets. Streaming jobs score and count incoming pair
requests exactly once.

Layout:
    functions/  column expressions (words, lexical features, rounding, stats)
    sources/    table, CSV and pair readers and writers
    operators/  DataFrame -> DataFrame building blocks
    ml/         the similarity model, its training loop and encoder scoring
    streaming/  Structured Streaming jobs over the request stream
    plans/      end-to-end jobs that read a folder of tables
"""

__version__ = "0.1.0"
