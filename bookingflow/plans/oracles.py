"""Reference SQL (DuckDB dialect) stating what some jobs return, one ``.sql`` file per job
beside this module, over the dump's tables registered as views under their names."""

from __future__ import annotations

from pathlib import Path

ORACLES: dict[str, str] = {p.stem: p.read_text() for p in sorted(Path(__file__).parent.glob("*.sql"))}
