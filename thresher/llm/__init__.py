"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and packing.

The operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``; some also read ``lang`` and
``source``. Unless a docstring says otherwise, these rules apply to all of them:

* Null text is treated as an empty string, and text is never truncated.
* Ids and entire rows may be null or duplicated. Every input row gets its own result. When documents must be ordered,
  the lowest id comes first, null ids sort last, and ties are broken by a hash of the text.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect an operator, whatever their names. Operators that return the documents pass them through,
  except that an output column replaces an input column of the same name.
"""
