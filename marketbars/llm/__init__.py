"""Preparing a text corpus for language-model training, as jobs over DataFrames.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html), ``conversations`` (conv_id, turn, role, text) and ``labels`` (doc_id, quality, toxic).
Nothing else in the package imports this subpackage, so it can be left out of a deployment.

    exact_dedup      rows with equal texts, found by content hash and compared byte by byte
    near_duplicates  documents whose five-word shingles overlap by 80 % or more
    rules            measured quality rules, versioned policies and ablations
    quality_model    weak labels from overlapping heuristics, and a linear model trained on them
    domain_score     which documents read more like a target corpus than like the whole corpus
    url_filter       allow and block rules for URLs, and boosted trees for the rest
    chat             a small template language that renders conversations and their loss mask
    curriculum       mixing sources to target weights that change during training
    prefix_tree      the tree of all beginnings that conversations share
    bpe              encoding texts that share passages to token ids, and decoding
    repeats          passages repeated right after themselves, and texts without them
    packing          tokenising documents and packing them into fixed-length sequences
    warc             web archives compressed with an embedded dictionary
    jobs             the same as jobs of (spark, folder)
"""
