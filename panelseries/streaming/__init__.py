"""Keeping the national rollup current: targeted refresh and a file stream."""
