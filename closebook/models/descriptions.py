"""Catalog descriptions for published relations and columns."""

RELATIONS = {
    "price_history": "Daily bars as first loaded, unrounded and unfiltered.",
    "exchange_rates": "Daily exchange rates as first loaded.",
    "ingestion_log": "The outcome of every load of a source.",
    "stg_price_history": "The stored bars that have a close and were traded, to four places.",
    "stg_exchange_rates": "The stored rates, to six places.",
    "mart_daily_performance": "Every staged bar with its return and its rolling measures.",
    "mart_executive_summary": "Each asset as of its own latest bar.",
    "mart_currency_impact": "Staged closes, with those in rand restated in dollars.",
}

# Column descriptions are shared: a column has the same meaning in every relation.
COLUMNS = {
    "ticker": "The asset's symbol.",
    "ticker_name": "The asset's display name when the bar was loaded.",
    "date": "The trading day on the asset's own exchange.",
    "open": "The day's first price, in the asset's currency.",
    "high": "The day's highest price, in the asset's currency.",
    "low": "The day's lowest price, in the asset's currency.",
    "close": "The day's last price, in the asset's currency.",
    "volume": "The units traded that day.",
    "ingested_at": "When the row was loaded, in UTC.",
    "base_currency": "The currency of which one unit is priced.",
    "quote_currency": "The currency that the rate is expressed in.",
    "rate": "Units of the quote currency per unit of the base currency.",
    "rate_date": "The day on which the rate was fetched.",
    "run_id": "Identifies one load of one source.",
    "source": "What was loaded: prices or fx.",
    "records_loaded": "The rows that the load inserted.",
    "status": "success or error.",
    "error_message": "Why the load failed.",
    "started_at": "When the load began, in UTC.",
    "completed_at": "When the load ended, in UTC.",
    "watchlist_id": "The watchlist that was loaded; null if all were.",
    "price_date": "The trading day on the asset's own exchange.",
    "open_price": "The day's first price, to four places.",
    "high_price": "The day's highest price, to four places.",
    "low_price": "The day's lowest price, to four places.",
    "close_price": "The day's last price, to four places.",
    "prev_close_price": "The close of the preceding bar, however old.",
    "daily_return_pct": "The change from the preceding close in percent; null if that is 0.",
    "rolling_7d_avg_price": "The mean close of this bar and up to six before it.",
    "rolling_30d_volatility": "The sample standard deviation of the last 30 bars' returns.",
    "price_currency": "The currency of the asset's prices.",
    "latest_price_date": "The date of the asset's latest bar.",
    "latest_close": "The close of the asset's latest bar.",
    "return_1d_pct": "The latest bar's return in percent.",
    "return_7d_pct": "The change in percent from the last close at least 7 days older.",
    "return_30d_pct": "The change in percent from the last close at least 30 days older.",
    "volatility_30d": "The latest bar's rolling volatility; daily, not annualised.",
    "summary_generated_at": "When the row was computed.",
    "original_currency": "The currency of the asset's prices.",
    "original_close": "The close in that currency.",
    "close_price_usd": "The close in dollars; null unless it is in dollars or has a rand rate.",
    "zar_rate": "Rand per dollar: the latest rate on or before the trading day.",
    "fx_rate_date": "The date of that rate.",
}
