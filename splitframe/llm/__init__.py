"""Operators that turn a raw corpus into language-model training data.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

- Rows with a null ID are ignored and dropped from the result.
- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Documents are processed whole, so a task needs a few dozen times a document's size in memory. The
  tests cover documents of up to a few megabytes.
- Other columns are ignored, whatever their names. Operators that filter documents return them unchanged.
- Empty input produces an empty result with the usual schema.
"""

from splitframe import errors
from splitframe.distributed.workers import register_modules_by_value

register_modules_by_value(__name__, errors.__name__)
