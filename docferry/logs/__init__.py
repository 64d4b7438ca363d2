"""Analysis of load logs, given as rows of (log_file, line_no, line_text)."""
