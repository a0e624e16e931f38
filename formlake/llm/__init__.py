"""Operators that prepare text corpora for language model training. The rest of the library doesn't depend on them."""
