"""Operators that prepare training data for language models.

They take DataFrames of documents with an integer ``doc_id`` and a ``text`` column. Unless an
operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- a null id is treated as a regular id, and rows with the same id but different text stay separate;
- duplicate rows are preserved and get the same result;
- empty input produces an empty result with the usual schema;
- other columns are passed through or ignored, and any named like an output column is overwritten.

`rowferry.llm.queries` provides a ready-made job for each operator.
"""
