"""Data sources and sinks: Parquet tables, databases, directory trees and object stores."""
