"""Language identification with a byte-level recurrent neural network."""
