"""Job result reporting and logging."""

import logging
from dataclasses import dataclass

log = logging.getLogger("platbook")


@dataclass(frozen=True)
class Report:
    """Metrics from a job run. `rows` is the primary count, usually the number of rows inserted."""

    rows: int
    details: dict


def report(summary: str, row_count: int, **details) -> Report:
    log.info(
        "%s: %d%s",
        summary,
        row_count,
        "".join(f", {name}={value}" for name, value in details.items()),
    )
    return Report(row_count, details)
