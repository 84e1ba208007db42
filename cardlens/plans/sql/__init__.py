"""DuckDB SQL stating what the table queries return, used to test them.

Each ``<query>.sql`` file holds one query body; the shared building blocks
(parsed lines, validated transactions, decoded records, stored replies, point
countries) are files too and are prefixed as CTEs when a body names them.
"""

from importlib import resources

# Shared blocks in dependency order: (CTE name, file).
_BLOCKS = [
    ("parsed_lines", "parsed_lines"),
    ("tx", "valid_transactions"),
    ("point_countries", "point_countries"),
    ("replies", "replies"),
    ("best_replies", "best_replies"),
    ("records", "records"),
    ("mtx", "message_transactions"),
    ("message_point_countries", "message_point_countries"),
]
_NEEDS = {
    "tx": ["parsed_lines"],
    "point_countries": ["tx"],
    "best_replies": ["replies"],
    "mtx": ["records"],
    "message_point_countries": ["mtx"],
}


def _text(stem: str) -> str:
    return resources.files(__name__).joinpath(f"{stem}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have SQL here."""
    shared = {stem for _, stem in _BLOCKS}
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql") and p.name[:-4] not in shared
    )


def duckdb_sql(name: str) -> str:
    """Full DuckDB statement for query ``name`` over views named like the tables."""
    return with_blocks(_text(name))


def with_blocks(body: str) -> str:
    """``body`` prefixed with the shared CTEs it names (and those they need)."""
    wanted: set[str] = set()

    def want(cte: str) -> None:
        if cte not in wanted:
            wanted.add(cte)
            for dep in _NEEDS.get(cte, []):
                want(dep)

    for cte, _ in _BLOCKS:
        if any(tok in body for tok in (f" {cte} ", f" {cte}\n", f" {cte})")) or body.rstrip().endswith(f" {cte}"):
            want(cte)
    ctes = [f"{cte} AS (\n{_text(stem)}\n)" for cte, stem in _BLOCKS if cte in wanted]
    return ("WITH " + ",\n".join(ctes) + "\n" if ctes else "") + body
