"""Keep each ticker's latest quotes in Spark's state store. A batch only reads and writes state for its own tickers."""

import sys
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fundwatch.schemas import ACTIVITY, to_ddl

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TIMELINE_COLUMNS = {
    "ticker": "string",
    "day": "string",
    "figures": "string",
    "arrival": "string",
    "copies": "bigint",
}


def with_history(quotes_df: DataFrame, history_rows: int) -> DataFrame:
    """Emit each batch's quotes together with the previous `history_rows` quotes for each of its tickers.

    `arrival` is "held" for rows from state, "repeated" for duplicates, "late" if the trade date is null or not after
    the ticker's latest, and "new" otherwise. `copies` is the number of occurrences a row represents. State never expires.
    """
    # Serialize amounts as strings so they pass through Python and the state store without losing precision.
    date_str = coalesce(col("trade_date").cast("string"), lit(""))
    activity_json = to_json(struct(*ACTIVITY))
    by_ticker = quotes_df.select(
        "ticker", date_str.alias("day"), activity_json.alias("figures")
    ).groupBy("ticker")
    timeline_df = by_ticker.applyInPandasWithState(
        lambda key, batches, state: _update_ticker_state(
            *key, batches, state, history_rows
        ),
        outputStructType=to_ddl(_TIMELINE_COLUMNS),
        stateStructType="days array<string>, figures array<string>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    typed_columns = {
        "trade_date": col("day").try_cast("date"),
        "figures": from_json("figures", to_ddl(ACTIVITY)),
    }
    return timeline_df.withColumns(typed_columns).select(
        "ticker", "trade_date", "figures.*", "arrival", "copies"
    )


def _update_ticker_state(
    ticker: str, batches: Iterable[pd.DataFrame], state: GroupState, history_rows: int
) -> Iterator[pd.DataFrame]:
    """Classify a ticker's incoming quotes, update its state, and yield them with the stored history.

    Duplicates are counted incrementally, so memory scales with distinct quotes rather than total rows.
    """
    stored_quotes = list(zip(*state.get)) if state.exists else []
    incoming_counts = Counter(
        quote for batch in batches for quote in zip(batch["day"], batch["figures"])
    )
    history = list(stored_quotes)
    rows = [(*quote, "held", 1) for quote in stored_quotes]
    for quote, count in sorted(incoming_counts.items()):
        if quote not in stored_quotes:
            is_new = quote[0] > (history[-1][0] if history else "")
            history += [quote] * is_new
            rows.append((*quote, "new" if is_new else "late", 1))
            count -= 1
        if count:
            rows.append((*quote, "repeated", count))
    if len(history) > len(stored_quotes):
        state.update(tuple(map(list, zip(*history[-history_rows:]))))
    yield pd.DataFrame(
        [(ticker, *row) for row in rows], columns=list(_TIMELINE_COLUMNS)
    )
