"""Batch jobs. Each composes operators into a pipeline with an input and an output location."""
