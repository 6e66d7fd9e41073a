"""DuckDB reference SQL for the queries, kept simple for result comparison rather than optimized for scale.

A statement includes another with `{{name}}`. `{{name observations=reloaded}}` also replaces references to
`observations` in the included statement with the relation `reloaded`.
"""

import re
from pathlib import Path

FOLDER = Path(__file__).parent


def expand_includes(sql: str) -> str:
    """Replace each include directive with the referenced statement, wrapped in parentheses."""

    def render_include(match: re.Match) -> str:
        name, *renames = match[1].split()
        rename_map = dict(rename.split("=") for rename in renames)
        return (
            "("
            + re.sub(
                r"\w+",
                lambda token: rename_map.get(token[0], token[0]),
                statement(name),
            )
            + ")"
        )

    return re.sub(r"\{\{(.+?)\}\}", render_include, sql)


def statement(name: str, folder: Path = FOLDER) -> str:
    return expand_includes((folder / f"{name}.sql").read_text(encoding="utf-8"))


def load_statements(folder: Path = FOLDER) -> dict[str, str]:
    return {
        path.stem: statement(path.stem, folder) for path in sorted(folder.glob("*.sql"))
    }
