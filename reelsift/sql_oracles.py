"""DuckDB SQL stating what some jobs return, over tables registered as views
under their names. Tests compare the Spark jobs with these; each text lives in a ``.sql`` file
beside the module that computes the job."""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def _load() -> dict[str, str]:
    out = {}
    for f in sorted(_ROOT.rglob("*.sql")):
        out[f.stem] = f.read_text()
    return out


ORACLE_SQL = _load()
