"""Reference SQL (DuckDB dialect) that states what each job returns, used to test the jobs.

Each statement lives in its own ``.sql`` file beside the job code and reads the input tables
as views under their own names. A few statements are composed from others through
``{name}`` placeholders.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def _frame(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN '\\N' WHEN {col} = '' OR contains({col}, '\\N') OR {col} = '\\.' "
            f"OR regexp_matches({col}, '[,\"\\r\\n]') THEN '\"' || replace({col}, '\"', '\"\"') || '\"' "
            f"ELSE {col} END")


def _lookup(on: str) -> str:
    match = " AND ".join(f"q.{c} = p.{c}" for c in on.split(","))
    return load("first_request_lookup").replace("{on}", on).replace("{match}", match)


def load(name: str) -> str:
    """The statement ``name``, with its placeholders filled in."""
    text = (HERE / f"{name}.sql").read_text()
    text = re.sub(r"\{frame:(\w+)\}", lambda m: _frame(m.group(1)), text)
    for ref in set(re.findall(r"\{(feed_violations|feed_rows|tenant_copy|all_request_answers|batch_reconciliation|newest_rows)\}", text)):
        text = text.replace("{" + ref + "}", load(ref))
    if "{sku_lookup}" in text:
        text = text.replace("{sku_lookup}", _lookup("sku"))
    return text


def rule_violations(rule: str) -> str:
    return f"SELECT * FROM ({load('feed_violations')}) WHERE rule = '{rule}'"


def key_lookup(on: str) -> str:
    """The first call's lookup on comma-separated key columns."""
    return _lookup(on)
