"""Operators that process many graphs in parallel.

Directed graphs are DataFrames of distinct edges `(graph BIGINT, src STRING, dst STRING)`. The strategy depends on each
graph's size. Graphs that fit in a single task are distributed with one shuffle and processed in memory. Larger graphs
use iterative joins, materializing the result after each iteration. Both strategies are exact at any depth.
"""
