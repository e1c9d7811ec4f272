"""Token counting, encoding, decoding and training sequence packing with pretrained tokenizers."""
