"""Operators that prepare a text corpus for training a language model.

Most take a DataFrame of documents with an integer ``doc_id`` and a string ``text`` and return its
rows with columns added; three take web pages, embeddings or conversations instead. Unless an
operator documents otherwise:

* other columns pass through unchanged, including nulls, except that an added column overwrites an
  existing column with the same name;
* null text is treated as empty, and texts are never truncated;
* invalid UTF-8 never fails a job and is decoded as U+FFFD in character-level operations;
* rows with the same ``doc_id`` are duplicates of one document and all get the same result;
* an empty input produces an empty output with the same added columns.

Intermediate tables are written to the shared directory set by ``spark.checkpoint.dir``, so jobs
tolerate executor loss. Nothing else in the library depends on this package.
"""
