"""Reports on the cluster requirements of runs, their staging needs, and cluster costs."""
