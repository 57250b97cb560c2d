"""Object store plans: inventory, uploads and overwrite conflicts."""
