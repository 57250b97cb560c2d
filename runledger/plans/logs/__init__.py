"""Task log analysis: line parsing, multiline record assembly, error extraction and template mining."""
