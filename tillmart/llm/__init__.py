"""Operators that turn a text corpus into training data for language models.

html_extraction  main content extraction from web pages, using a graphical model on the element tree
language_id      language identification, using cross-parsing against suffix automata
line_dedup       exact and near-duplicate line deduplication
simhash_dedup    near-duplicate document detection, comparing at the anchors of a covering code
substring_dedup  duplicate passage detection, using suffix arrays
embedding_dedup  near-duplicate embedding detection by cosine similarity, using cover trees
top_k            exact inner-product search, using columnar branch and bound
bpe              byte-level BPE encoding and decoding
packing          best-fit packing of documents into sequences
training_order   shuffled, fixed-stride token shards

Operators that compare documents share these conventions. A document is identified by its ``doc_id`` and text,
so rows that match on both are one document. A null ``doc_id`` sorts last. Other columns are never read,
regardless of name; when they are passed through, an output column replaces an input column of the same name.

Nothing else in the library depends on this subpackage.
"""
