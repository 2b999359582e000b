"""Operators that prepare text, pages and embeddings for training language models.

Functions that run inside Spark's tasks are plain module functions, so executors need this
package on their Python path (an installed package, or `--py-files`).
"""
