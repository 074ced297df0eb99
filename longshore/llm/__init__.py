"""Text corpus preprocessing for language model training.

The operators take DataFrames with a ``text`` column and, where documents need an identifier, an
integer ``doc_id``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- duplicate rows are preserved, and each gets the same result;
- other columns pass through, unless a result column of the same name replaces them;
- empty input produces an empty result with the usual schema.
"""
