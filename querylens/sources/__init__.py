"""Readers and writers.

* ``log_table``     the search log as delivered by the collectors (one row per delivery)
* ``text_files``    plain-text folders: the log as files, count tables and reports
* ``saved_counts``  count tables saved by earlier runs, parsed and validated
* ``storage``       the shared working folder and atomic folder commits
"""

from querylens.sources.log_table import hidden_file, log_lines, read_log_table, table_path

__all__ = ["hidden_file", "log_lines", "read_log_table", "table_path"]
