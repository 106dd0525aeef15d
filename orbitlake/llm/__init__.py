"""Preparing text corpora for language-model training: filters, near
duplicates, token work and packing, each as a Spark job over documents."""
