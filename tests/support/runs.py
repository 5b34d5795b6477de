"""Helpers for inspecting the table files and logs written by a pipeline run."""

from datetime import timedelta

from tests.support.builders import STORED_AT, day, line_row, quote_record


def make_quote_line(file_id, ticker, day_number, close_cents, landed_on=1):
    """Build a `quote_lines` row with a quote for the given trading day."""
    return line_row(
        file_id,
        quote_record(ticker, f"{day(day_number):%Y%m%d}", close_cents),
        STORED_AT + timedelta(landed_on - 1),
    )


def list_table_files(run, *specs) -> set[str]:
    return {path for spec in specs for path in run.table(spec).read().inputFiles()}


def periods(paths) -> set[int]:
    return {int(path.split("period=")[1][:6]) for path in paths}


def list_files_before(run, period, *specs) -> list[str]:
    return [
        path for path in list_table_files(run, *specs) if max(periods([path])) < period
    ]


def figures(run, step) -> dict:
    return next(entry["figures"] for entry in run.log() if entry["step"] == step)
