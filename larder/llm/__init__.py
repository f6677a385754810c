"""Text corpus preprocessing for language model training.

Every operator takes DataFrames and returns one. Documents require ``doc_id`` and ``text`` columns;
see :mod:`larder.llm.documents` for edge-case handling. :mod:`larder.llm.queries` applies each
operator to the tables in a data directory. Nothing else in the library depends on this package.
"""
