"""Shared helpers for corpus operators: text kernels, skew-aware joins, labels and file I/O."""
