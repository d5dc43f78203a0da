"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. All operators follow these conventions:

- Null text is treated as empty, and empty input produces an empty result with the usual output schema.
- Each input row produces one output row, unless the operator is a filter. This includes rows with null or
  duplicate ids.
- All input columns pass through, except those overwritten by an output column of the same name.
- Text is never truncated. A task needs enough memory for one batch of a few megabytes, or for its longest text.
"""
