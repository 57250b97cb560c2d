"""Tokenize documents and pack them into fixed-length training sequences."""
