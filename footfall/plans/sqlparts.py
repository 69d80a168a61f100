"""Combining DuckDB common-table-expression blocks into one statement prefix."""


def combine(*blocks: str) -> str:
    """Join 'WITH a AS (...), b AS (...)' blocks into a single WITH list."""
    out = []
    for i, b in enumerate(blocks):
        b = b.strip()
        assert b.upper().startswith("WITH"), "each block starts with WITH"
        out.append(b if i == 0 else "," + b[4:])
    return "\n".join(out)
