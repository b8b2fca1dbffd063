"""Data-parallel training of the classifiers and of word vectors."""
