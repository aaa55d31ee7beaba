"""Corpus operator tests. Set ``TOKENIZER_DIR`` to the directory containing the tokenizer files."""
