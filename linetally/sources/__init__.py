"""Readers: line tables, raw text files, small-file packing, routing by file
name and the lookup-table reader."""

from linetally.sources.lines import (
    base_name,
    lines_before_first_empty,
    read_line_table,
    read_table,
    scan_by_filename,
    scan_small_files,
    scan_text_lines,
    small_file_packing,
)

__all__ = [
    "base_name", "lines_before_first_empty", "read_line_table", "read_table", "scan_by_filename",
    "scan_small_files", "scan_text_lines", "small_file_packing",
]
