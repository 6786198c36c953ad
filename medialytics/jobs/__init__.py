"""Batch jobs. Each takes DataFrames and an output folder, and is safe to rerun if interrupted at any point."""
