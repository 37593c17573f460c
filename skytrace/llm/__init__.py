"""Preparing text corpora for language-model training: filtering, de-duplication,
token counts and packing, each as a Spark job over whole tables."""
