"""Standard parameters of the shop jobs."""

from __future__ import annotations

from pathlib import Path

from cartsignal.functions.frame import DEFAULT_WINDOWS, Frame

# Training cutoff: features before it, labels in the five days from it.
TRAIN_CUTOFF = "2016-04-09 00:00:00"
# Scoring cutoff: features before it; the five days after the log's end are predicted.
SCORE_CUTOFF = "2016-04-16 00:00:00"
TARGET_CATEGORY = 8
HORIZON_DAYS = 5
SEED = 2017


def train_frame(windows=DEFAULT_WINDOWS) -> Frame:
    return Frame.at(TRAIN_CUTOFF, HORIZON_DAYS, windows)


def score_frame(windows=DEFAULT_WINDOWS) -> Frame:
    return Frame.at(SCORE_CUTOFF, HORIZON_DAYS, windows)


SQL_DIR = Path(__file__).resolve().parent
SQL_DIRS = (SQL_DIR, SQL_DIR.parent / "streaming")


def result_sql(name: str) -> str | None:
    """The SQL statement of a job's result, when the job has one (beside the job's module)."""
    for folder in SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def result_sql_names() -> list[str]:
    return sorted(p.stem for folder in SQL_DIRS for p in folder.glob("*.sql"))
