"""Prepare text for training language models: filter, deduplicate, scrub, label, format and pack.

All document operators follow the same contract:

* They return every input row with its columns, followed by the result columns. An input column
  with the same name as a result column is overwritten; all other columns are unchanged.
* Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD. Text is never
  truncated, regardless of length.
* Ids may be null or duplicated. Duplicate input rows produce duplicate output rows.
* Empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
