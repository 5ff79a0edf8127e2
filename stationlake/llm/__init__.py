"""Preparing web and document text for language-model training, as Spark jobs."""
