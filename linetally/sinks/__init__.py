"""Writers: text lines, tab-separated records, labelled records, partitioned
and sharded outputs, and guards for output paths."""

from linetally.sinks.replace import replace_output
from linetally.sinks.text import (
    check_output_path,
    format_labeled,
    tsv_line,
    write_by_bucket,
    write_lines,
    write_output,
    write_sharded,
    write_tsv,
)

__all__ = ["check_output_path", "format_labeled", "replace_output", "tsv_line", "write_by_bucket", "write_lines",
           "write_output", "write_sharded", "write_tsv"]
