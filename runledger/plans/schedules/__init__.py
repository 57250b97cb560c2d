"""Reports on the expected runs of daily workflows and their date parameters."""
