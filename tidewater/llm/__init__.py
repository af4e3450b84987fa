"""Preparation of text corpora for language-model training, as DataFrame operators.

Every operator takes and returns DataFrames, reads only the columns it names and
works through Arrow batches, so memory per task is bounded by one batch.
"""
