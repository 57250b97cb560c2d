"""Reports on steps, runs and watcher tasks, built from status polls."""
