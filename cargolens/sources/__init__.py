"""Reading stored tables and topic records, writing results."""

from cargolens.sources.tables import read_table, table_path
from cargolens.sources.workspace import run_dir, work_dir

__all__ = ["read_table", "table_path", "run_dir", "work_dir"]
