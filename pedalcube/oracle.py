"""DuckDB SQL stating what each job returns, for testing the Spark jobs.

Each job with a fixed answer has a ``<job>.sql`` file in a ``sql`` folder
beside the module that computes it.  Its first line, ``-- uses: ...``, names
shared fragments of common table expressions (for example the typed and
cleaned trips) that are put in front of it; the input tables are DuckDB
views named as the stored tables (``ride_log``, ``feed_lines``, ...).
Approximate jobs, previews and the end-to-end run have no entry.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = [_ROOT / "plans" / "sql", _ROOT / "sources" / "sql", _ROOT / "streaming" / "sql"]


def _fragments() -> dict[str, Path]:
    return {p.stem: p for folder in _FOLDERS for p in folder.glob("*.sql")}


def _strip_comment_lines(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def compose(name: str) -> str:
    """Standalone SQL of one job: its fragments as a WITH clause, then its query."""
    files = _fragments()
    text = files[name].read_text()
    first = text.splitlines()[0]
    uses = first.removeprefix("-- uses:").split() if first.startswith("-- uses:") else []
    body = _strip_comment_lines(text).strip()
    if not uses:
        return body
    ctes = ",\n".join(_strip_comment_lines(files[u].read_text()).strip() for u in uses)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def job_sql() -> dict[str, str]:
    """Composed SQL of every job that has a ``-- uses:`` query file."""
    out = {}
    for name, path in _fragments().items():
        if path.read_text().startswith("-- uses:"):
            out[name] = compose(name)
    return out


ORACLE_SQL: dict[str, str] = job_sql()
