"""Write a small table as a sequence of landed Parquet files, oldest first."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


def land_in_order(table: pa.Table, order_col: str, n_files: int, folder: Path) -> list[Path]:
    """Split ``table`` by ``order_col`` into ``n_files`` files with increasing modification times."""
    folder.mkdir(parents=True, exist_ok=True)
    idx = pa.compute.sort_indices(table, sort_keys=[(order_col, "ascending")])
    ordered = table.take(idx)
    size = -(-ordered.num_rows // n_files)
    paths = []
    for i in range(n_files):
        part = ordered.slice(i * size, size)
        path = folder / f"part-{i:04d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


def stage(paths: list[Path], live: Path, upto: int) -> None:
    """Make the first ``upto`` landed files visible in ``live`` (hard links keep mtimes)."""
    live.mkdir(parents=True, exist_ok=True)
    for p in paths[:upto]:
        target = live / p.name
        if not target.exists():
            os.link(p, target)
