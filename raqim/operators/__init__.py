"""DataFrame-to-DataFrame operators.

Every operator takes and returns DataFrames and builds a lazy plan; nothing is
collected to the driver.  Corpus frames carry ``doc_id, label, text``.
"""
