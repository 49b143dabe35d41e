"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or pages) and the
named query that applies it to a folder of tables.  Nothing outside this
package depends on it.
"""
