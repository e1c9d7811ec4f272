"""Document scoring with an n-gram language model trained on the corpus."""
