"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Unless its docstring says otherwise, a document
operator follows these rules:

* It reads every row and every text in full. Null text is treated as empty.
* Each row is a document. Ids may be null or duplicated, so they are never used as a join key.
* Input columns pass through unchanged, regardless of name. A column is overwritten only if it has
  the same name as an output column.
* Empty input produces an empty result with the usual schema.
"""
